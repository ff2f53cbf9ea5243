"""Route groups so that an expensive transformation runs only on the few that need it."""

from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame

from skyfurrow.scaling.hot_keys import BucketSizes
from skyfurrow.scaling.joins import fits_broadcast, join_lookup
from skyfurrow.sources.scratch import materialize


def route_groups(
    dfs: Sequence[DataFrame],
    special_keys_df: DataFrame,
    default_transform: Callable[..., DataFrame],
    special_transform: Callable[..., DataFrame],
    sizes: Sequence[BucketSizes | None] = (),
) -> DataFrame:
    """Apply ``special_transform`` to groups in ``special_keys_df``, else ``default_transform``.

    Each transform receives its subset of every input, and both must return the same columns.
    ``sizes`` holds each input's `compute_bucket_sizes` result for the columns of
    ``special_keys_df``, where available.
    """
    special_keys_df = materialize(special_keys_df)
    if special_keys_df.isEmpty():
        return default_transform(*dfs)
    can_broadcast = fits_broadcast(special_keys_df)

    def filter_inputs(how: str) -> list[DataFrame]:
        return [
            join_lookup(
                df,
                special_keys_df,
                special_keys_df.columns,
                how,
                small=can_broadcast,
                sizes=bucket_sizes,
            )
            for df, bucket_sizes in zip_longest(dfs, sizes)
        ]

    return default_transform(*filter_inputs("left_anti")).unionByName(
        special_transform(*filter_inputs("left_semi"))
    )
