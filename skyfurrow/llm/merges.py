"""An array-backed byte-level BPE vocabulary: greedy tokenization, validation and exact fallback.

A token sequence is the BPE encoding if and only if every adjacent pair, re-encoded in isolation,
yields the same two tokens (Berglund and van der Merwe, 2023). This makes validation cheap.
"""

import heapq
import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skyfurrow.llm.batches import to_list_array, concat_ranges, utf8_bytes

_NO_MERGE_RANK = np.iinfo(np.int32).max

# Words of up to this many bytes use the vectorized merge; longer words use a per-word heap.
_MAX_SHORT_WORD_LENGTH = 31

# Bytes that map to themselves in a byte-level vocabulary file. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary:
    """The tokens and merges of a tokenizer file in the JSON format of the tokenizers library."""

    def __init__(self, content: bytes | str) -> None:
        config = json.loads(content)
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        to_byte = {0x100 + n: byte for n, byte in enumerate(non_printable)}
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = {
            n: text.translate(to_byte).encode("latin-1") for text, n in ids.items()
        }
        byte_ids = {raw[0]: n for n, raw in token_bytes.items() if len(raw) == 1}
        self._byte_ids = [byte_ids[byte] for byte in range(256)]
        token_bytes |= {n: text.encode() for text, n in self.special.items()}
        self.spellings = [token_bytes.get(n, b"") for n in range(max(token_bytes) + 1)]
        self.lengths = np.array([len(raw) for raw in self.spellings])

        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        self._left, self._right, merged_ids = merges.T
        ranks = np.arange(len(merges))
        self._made_at = np.full(len(self.spellings), -1)
        self._made_at[merged_ids] = ranks
        if (self._made_at[merged_ids] != ranks).any() or (
            self._made_at[merges[:, :2].T] >= ranks
        ).any():
            raise ValueError(
                "Every token must have one merge, which follows those of its parts"
            )
        keys = self._pair_key(self._left, self._right)
        self._ranks = _IntLookupTable(keys, ranks, missing=_NO_MERGE_RANK)
        self._rank_of_pair = dict(zip(keys.tolist(), ranks.tolist()))
        self._made = merged_ids
        self._build_trie()

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as token ids, falling back to exact BPE if the greedy result is invalid."""
        tokens, offsets = self.propose(words)
        invalid_idx = self.refuted(tokens, offsets)
        merged = self.merge_exactly(words.take(invalid_idx))
        encoded = _replace_at(
            to_list_array(tokens, np.diff(offsets)), invalid_idx, merged
        )
        special_idx = pc.index_in(pa.array(list(self.special), words.type), words)
        special = pa.array([[token] for token in self.special.values()], encoded.type)
        return _replace_at(
            encoded,
            special_idx.drop_null().to_numpy(),
            special.filter(special_idx.is_valid()),
        )

    def propose(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match. Return the flat token ids and per-word offsets."""
        data, offsets = utf8_bytes(words)
        word_end = np.repeat(offsets[1:], np.diff(offsets))

        # Traverse the trie from all positions at once.
        longest = np.zeros(len(data), np.int32)
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        depth = 0
        while len(start):
            node = self._children[256 * node + data[start + depth]]
            depth += 1
            token = self._token_at[node]
            longest[start[token >= 0]] = token[token >= 0]
            active = (node > 0) & (start + depth < word_end[start])
            start, node = start[active], node[active]

        # Follow the matches from each word's start, using pointer doubling to speed up long words.
        jump = np.append(np.arange(len(data)) + self.lengths[longest], len(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        while not is_boundary[reached := jump[is_boundary]].all():
            is_boundary[reached] = True
            jump = jump[jump]
        return longest[is_boundary[:-1]], np.cumsum(is_boundary)[offsets] - 1

    def refuted(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        word_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        pair_idx = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        return np.unique(
            word_idx[
                pair_idx[
                    self._merge_across(
                        tokens[pair_idx], tokens[pair_idx + 1], _NO_MERGE_RANK
                    )
                ]
            ]
        )

    def merge_exactly(self, words: pa.Array) -> pa.ListArray:
        """Apply the merges to each word by rank, leftmost first."""
        is_long = pc.binary_length(words).to_numpy() > _MAX_SHORT_WORD_LENGTH
        short_tokens = self._merge_short(pc.if_else(is_long, b"", words))
        long_tokens = pa.array(
            map(self._merge_long, words.filter(is_long).to_pylist()), short_tokens.type
        )
        return _replace_at(short_tokens, np.flatnonzero(is_long), long_tokens)

    def _merge_short(self, words: pa.Array) -> pa.ListArray:
        """Encode words as rows of a padded matrix, applying one merge per row in each pass."""
        pad_id = len(self.spellings)
        width = _MAX_SHORT_WORD_LENGTH + 1
        data, offsets = utf8_bytes(words)
        pos = concat_ranges(np.arange(len(words)) * width, np.diff(offsets))
        tokens = np.full(len(words) * width, pad_id, np.int32)
        tokens[pos] = np.array(self._byte_ids)[data]
        ranks = np.full(len(tokens), _NO_MERGE_RANK, np.int32)
        ranks[pos] = self._ranks[self._pair_key(tokens[pos], tokens[pos + 1])]
        next_pos, prev_pos = (
            np.arange(len(tokens), dtype=np.int32) + step for step in (1, -1)
        )
        rows = np.arange(len(words))
        while len(rows):
            pos = rows * width + ranks.reshape(-1, width)[rows].argmin(axis=1)
            pos = pos[ranks[pos] < _NO_MERGE_RANK]
            right_pos, rows = next_pos[pos], pos // width
            tokens[pos], tokens[right_pos], ranks[right_pos] = (
                self._made[ranks[pos]],
                pad_id,
                _NO_MERGE_RANK,
            )
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                ranks[left] = self._ranks[self._pair_key(tokens[left], tokens[right])]
        is_token = tokens != pad_id
        return to_list_array(tokens[is_token], is_token.reshape(-1, width).sum(axis=1))

    def _merge_long(self, word: bytes) -> list[int]:
        """Encode a word of n bytes in O(n log n) using a heap of candidate merges."""
        get_rank = self._rank_of_pair.get
        key_base = len(self.spellings) + 1
        pad_id = key_base - 1
        tokens = [*map(self._byte_ids.__getitem__, word), pad_id]
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))
        pair_ranks = (get_rank(a * key_base + b) for a, b in zip(tokens, tokens[1:]))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(pair_ranks) if rank is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(tokens[pos] * key_base + tokens[right_pos]) != rank:
                continue
            tokens[pos], tokens[right_pos] = int(self._made[rank]), pad_id
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    rank := get_rank(tokens[left] * key_base + tokens[right])
                ) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token != pad_id]

    def _merge_across(
        self, left: np.ndarray, right: np.ndarray, until: int
    ) -> np.ndarray:
        """Check whether a merge would cross each pair's boundary before both tokens are complete.

        Repeatedly split the more recently merged token, keeping the half next to the boundary.
        Two adjacent halves merge if their rank precedes that of the merge that would consume
        either one. For the input pair itself, that rank limit is ``until``.
        """
        crossed = np.zeros(len(left), bool)
        pair_idx = np.arange(len(left))
        until = np.full(len(left), until)
        while len(pair_idx):
            crossing = self._ranks[self._pair_key(left, right)] < until
            crossed[pair_idx[crossing]] = True
            active = ~crossing & (
                np.maximum(self._made_at[left], self._made_at[right]) >= 0
            )
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            split_left = left_rank > right_rank
            # Equal ranks apply left to right, so the boundary merge precedes the right token's.
            until = np.where(split_left, left_rank, right_rank + 1)
            left = np.where(split_left, self._right[left_rank], left)
            right = np.where(split_left, right, self._left[right_rank])
        return crossed

    def _build_trie(self) -> None:
        """Build a trie of the tokens reachable by merging. Greedy matching must use only these."""
        reachable = set(self._byte_ids)
        conflicts = self._merge_across(self._left, self._right, until=0)
        for token, left, right, has_conflict in zip(
            self._made, self._left, self._right, conflicts
        ):
            if not has_conflict and left in reachable and right in reachable:
                reachable.add(token)
        children: dict[int, int] = {}
        token_by_node = {}
        for token in reachable:
            node = 0
            for byte in self.spellings[token]:
                node = children.setdefault(256 * node + byte, len(children) + 1)
            token_by_node[node] = token
        self._children = _IntLookupTable(
            np.array(list(children)), np.array(list(children.values())), 0
        )
        self._token_at = np.full(len(children) + 1, -1)
        self._token_at[list(token_by_node)] = list(token_by_node.values())

    def _pair_key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (len(self.spellings) + 1) + right


class _IntLookupTable:
    """An integer-to-integer mapping with vectorized lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int) -> None:
        self._keys = pd.Index(keys)
        self._values = np.append(values, missing)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


def _replace_at(
    lists: pa.ListArray, indices: np.ndarray, replacements: pa.ListArray
) -> pa.ListArray:
    take_idx = np.arange(len(lists))
    take_idx[indices] = len(lists) + np.arange(len(replacements))
    return pa.concat_arrays([lists, replacements]).take(take_idx)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported"
        )
