"""Treatment recurrence: the time until another mission discovers a zone at a treated location."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.clock import event_time, seconds_between
from skyfurrow.functions.geometry import POSITION, cells_between, distance, grid_cell
from skyfurrow.functions.telemetry import has_zone, is_event_type
from skyfurrow.functions.values import ROUNDING_TOLERANCE, is_at_most, is_finite
from skyfurrow.operators.cleaning import filter_by_event_type
from skyfurrow.scaling.hot_keys import has_oversized_group
from skyfurrow.scaling.joins import join_lookup, match_many
from skyfurrow.scaling.ordered import OrderedGroups, group_total, sum_preceding
from skyfurrow.schema import ZONE_DISCOVERED, ZONE_PROCESSED
from skyfurrow.settings import get_oversized_group_threshold
from skyfurrow.sources.scratch import materialize

_ZONE = ["mission_id", "zone_id"]
_CELL = ["field_id", "cell_x", "cell_y"]
_PAGE = [*_CELL, "page"]

_FIRST_PAGE = 32
_PAGE_GROWTH = 8


def treatment_recurrence(
    events: DataFrame, missions: DataFrame, radius: float = 5
) -> DataFrame:
    """Match each zone's first treatment to the next discovery by another mission within ``radius``.

    A location's history is unbounded, so it is paginated rather than joined in full. Discoveries
    are ranked by time within each grid cell, and each treatment is joined to the pages that follow
    it. Only the few unmatched treatments continue, with exponentially larger pages.
    """
    first_reports = materialize(_get_first_zone_reports(events, missions))
    timeline = materialize(_build_timeline(first_reports, radius))
    discoveries = timeline.filter("NOT treats").select(
        *_CELL, F.struct("rank", "at", *_ZONE, *POSITION).alias("next")
    )
    is_recurrence = (
        (F.col("next.rank") >= F.col("rank"))
        & (F.col("next.mission_id") != F.col("mission_id"))
        & is_at_most(distance(POSITION, ("next.x", "next.y")), radius)
    )

    pending = timeline.filter("treats")
    matches = []
    page_size = _FIRST_PAGE
    while not (matches and pending.isEmpty()):
        current_page = F.floor(F.col("rank") / page_size)
        paged_treatments = pending.withColumn(
            "page", F.explode(F.array(current_page, current_page + 1))
        )
        paged_treatments = paged_treatments.filter(
            F.col("page") * page_size < F.col("total")
        )
        candidates = match_many(
            paged_treatments.drop("treated"),
            discoveries.withColumn("page", F.floor(F.col("next.rank") / page_size)),
            _PAGE,
            split=_may_exceed_tile_size(paged_treatments, page_size),
        )
        recurrences = candidates.filter(is_recurrence).withColumn(
            "next", F.col("next").dropFields(*POSITION)
        )
        matches.append(
            materialize(recurrences.groupBy(*_ZONE).agg(F.min("next").alias("next")))
        )
        with_more_pages = pending.withColumn(
            "rank", (current_page + 2) * page_size
        ).filter("rank < total")
        pending = materialize(with_more_pages.join(matches[-1], _ZONE, "left_anti"))
        # Prune the first two pages of each cell, since every pending treatment is past them.
        discoveries = discoveries.filter(F.col("next.rank") >= 2 * page_size)
        page_size *= _PAGE_GROWTH

    return (
        first_reports.filter("treats")
        .join(reduce(DataFrame.union, matches), _ZONE, "left")
        .select(
            *_ZONE,
            "field_id",
            F.col("at").alias("treated_at"),
            F.col("next.at").alias("recurred_at"),
            F.col("next.zone_id").alias("next_zone_id"),
            seconds_between("at", "next.at").alias("lasted_sec"),
        )
    )


def _get_first_zone_reports(events: DataFrame, missions: DataFrame) -> DataFrame:
    """Return the first discovery and first treatment (flagged by ``treats``) per mission and zone."""
    reports = filter_by_event_type(events, ZONE_DISCOVERED, ZONE_PROCESSED).filter(
        has_zone() & is_finite(*POSITION)
    )
    mission_lookup = missions.select("mission_id", "field_id", "started_at").dropna()
    reports = reports.select(*_ZONE, *POSITION, "event_type", "timestamp")
    enriched = join_lookup(reports, mission_lookup, ["mission_id"])
    with_event_time = enriched.withColumn("at", event_time()).filter(F.isnotnull("at"))
    grouped = with_event_time.groupBy(
        *_ZONE, "field_id", is_event_type(ZONE_PROCESSED).alias("treats")
    )
    first_reports = grouped.agg(F.min(F.struct("at", *POSITION)).alias("first"))
    return first_reports.select(*_ZONE, "field_id", "treats", "first.*")


def _build_timeline(zone_reports: DataFrame, radius: float) -> DataFrame:
    """Build a timeline per grid cell of its treatments and all discoveries within search range.

    Within a cell, ``rank`` counts preceding discoveries, ``total`` counts all discoveries, and
    ``treated`` counts preceding treatments. Treatments with no later discovery and discoveries
    with no earlier treatment are dropped.
    """
    padded_radius = radius + 2 * ROUNDING_TOLERANCE
    cell_size = 2 * (padded_radius + ROUNDING_TOLERANCE)
    for axis in POSITION:
        nearby_cells = cells_between(
            F.col(axis) - padded_radius, F.col(axis) + padded_radius, cell_size
        )
        cells = F.when(F.col("treats"), F.array(grid_cell(axis, cell_size))).otherwise(
            nearby_cells
        )
        zone_reports = zone_reports.withColumn(f"cell_{axis}", F.explode(cells))
    is_discovery = (~F.col("treats")).cast("int")
    ordered = OrderedGroups.of(
        zone_reports, _CELL, ["at", "treats", "zone_id", "mission_id"]
    )
    ranked = ordered.scan(
        place=sum_preceding(1),
        rank=sum_preceding(is_discovery),
        total=group_total(is_discovery),
    )
    timeline = ranked.rows.withColumn("treated", F.col("place") - F.col("rank")).drop(
        "place"
    )
    return timeline.filter("if(treats, rank < total, treated > 0)")


def _may_exceed_tile_size(paged_treatments: DataFrame, page_size: int) -> bool:
    """Check whether joining any page to its treatments may exceed one `match_many` tile.

    The page size is known, so discoveries need not be counted. The first treatments in each cell
    are also skipped, since they fill at most half a tile when the page is small.
    """
    tile_rows = get_oversized_group_threshold(paged_treatments.sparkSession)
    later_treatments = paged_treatments.filter(F.col("treated") >= tile_rows)
    return 2 * page_size > tile_rows or has_oversized_group(later_treatments, _PAGE)
