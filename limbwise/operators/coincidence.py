"""Spatial nearest-neighbour search between profiles within a time limit.

Profiles are hashed into the cells of a space-time grid, so only nearby profiles are compared. For
dense data the search starts with a small radius. Profiles left unmatched have no close candidates,
so the next search, with a larger radius, stays just as sparse.

Shrinking the radius cannot separate profiles with identical coordinates. When many of them fall in
one *period* (a time bucket as long as the time limit), they form a *cluster*, which is collapsed
into a single candidate row. The member that matches a query then depends only on the tie-break,
which is resolved with running minima over time.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.functions.numbers import snap_to_zero
from limbwise.functions.physics import METRES_PER_KM, PLANET_RADIUS
from limbwise.operators.ordering import GroupOrder
from limbwise.operators.selection import all_not_null
from limbwise.operators.skew import join_lookup
from limbwise.schema import PROFILE_KEY
from limbwise.settings import require_positive
from limbwise.storage.workspace import materialize, stage

_SPATIAL_COLUMNS = ("x", "y", "z")
_COORDINATES = (*_SPATIAL_COLUMNS, "time")
_CELL_KEY = [f"cell_{name}" for name in _COORDINATES]
_CLUSTER_KEY = [*_SPATIAL_COLUMNS, "period"]

# The radius is divided by _RADIUS_GROWTH_FACTOR until a candidate's cell holds at most this many
# candidates on average, or until it would drop below _MIN_RADIUS, in metres.
_MAX_CELL_OCCUPANCY = 16
_RADIUS_GROWTH_FACTOR = 4
_MIN_RADIUS = 2.0


def compute_profile_positions(samples: DataFrame) -> DataFrame:
    """Return each profile's time and Cartesian position, in m, at its first level that has both."""
    valid_samples = samples.filter(
        F.col("lat").between(-90, 90) & all_not_null("lon", "unixtime")
    )
    first_values = [
        F.min_by(name, "level").alias(name) for name in ("lat", "lon", "unixtime")
    ]
    lat, lon = F.radians("lat"), F.radians("lon")
    return (
        valid_samples.groupBy(*PROFILE_KEY)
        .agg(*first_values)
        .select(
            *PROFILE_KEY,
            (F.cos(lat) * F.cos(lon) * PLANET_RADIUS).alias("x"),
            (F.cos(lat) * F.sin(lon) * PLANET_RADIUS).alias("y"),
            (F.sin(lat) * PLANET_RADIUS).alias("z"),
            F.col("unixtime").alias("time"),
        )
    )


def find_nearest_neighbours(
    positions: DataFrame, max_km: float, max_seconds: float
) -> DataFrame:
    """Match each profile to the nearest one from another orbit within the distance and time limits.

    Great-circle distances are compared in whole metres; ties go to the smaller orbit, then leg.
    """
    require_positive(max_km=max_km, max_seconds=max_seconds)
    # Adding zero normalises -0.0 to 0.0, so that identical positions have the same key.
    normalised_coords = {name: F.col(name) + 0.0 for name in _SPATIAL_COLUMNS}
    period = {"period": F.floor(F.col("time") / max_seconds)}
    queries = materialize(positions.withColumns(normalised_coords | period))
    candidates, members = _collapse_clusters(queries, max_seconds)
    *smaller_radii, max_radius = _choose_search_radii(
        candidates, max_km * METRES_PER_KM, max_seconds
    )

    results = []
    for radius in smaller_radii:
        # Defer matches within a metre of the radius, as they could tie with one just outside it.
        matches = _find_nearest_within_radius(
            queries, candidates, members, radius, max_seconds
        )
        results.append(materialize(matches.filter(F.col("distance") <= radius - 1)))
        queries = materialize(queries.join(results[-1], list(PROFILE_KEY), "left_anti"))
    results.append(
        _find_nearest_within_radius(
            queries, candidates, members, max_radius, max_seconds
        )
    )

    distance_km = snap_to_zero("distance", tolerance=1.0) / METRES_PER_KM
    return reduce(DataFrame.unionByName, results).select(
        *PROFILE_KEY,
        "match_orbit",
        "match_leg",
        distance_km.alias("distance_km"),
        "seconds_apart",
    )


def _collapse_clusters(
    positions: DataFrame, max_seconds: float
) -> tuple[DataFrame, DataFrame | None]:
    """Return the candidates, with one null-orbit row per cluster, and any cluster members."""
    clusters = materialize(
        positions.groupBy(*_CLUSTER_KEY)
        .count()
        .filter(F.col("count") > _MAX_CELL_OCCUPANCY)
        .drop("count")
    )
    if not (num_clusters := clusters.count()):
        return positions, None
    unclustered = join_lookup(
        positions, clusters, _CLUSTER_KEY, "left_anti", max_rows=num_clusters
    )
    members = join_lookup(
        positions, clusters, _CLUSTER_KEY, "left_semi", max_rows=num_clusters
    )
    clusters = clusters.withColumn("time", (F.col("period") + 0.5) * max_seconds)
    return (
        materialize(unclustered.unionByName(clusters, allowMissingColumns=True)),
        members,
    )


def _resolve_cluster_matches(
    cluster_pairs: DataFrame, members: DataFrame, max_seconds: float
) -> DataFrame:
    """Replace each matched cluster with its best member from another orbit within the time limit.

    A query's time range covers a prefix of its own and the next period, and a suffix of the
    previous one. Members are therefore scanned in both directions, and each query reads the running
    best and second-best orbits at the boundary of its range.
    """
    sweep = F.col("sweep")
    member = F.col("member")
    best = F.col("best")
    member_events = members.withColumn("sweep", F.explode(F.lit([-1, 1]))).select(
        *_CLUSTER_KEY,
        sweep,
        (sweep * F.col("time")).alias("at"),
        *PROFILE_KEY,
        F.struct(*PROFILE_KEY, "time").alias("member"),
    )
    period_offset = F.col("match_period") - F.col("period")
    query_events = (
        cluster_pairs.filter(F.abs(period_offset) <= 1)
        .withColumn("sweep", F.when(period_offset < 0, -1).otherwise(1))
        .withColumn("at", sweep * F.col("time") + max_seconds)
        .withColumns({name: F.col(f"match_{name}") for name in _CLUSTER_KEY})
        .select(*_CLUSTER_KEY, sweep, "at", *PROFILE_KEY, "time", "distance")
    )
    events = stage(member_events.unionByName(query_events, allowMissingColumns=True))
    order = GroupOrder.fit(
        events, [*_CLUSTER_KEY, "sweep"], ["at", member.isNull(), *PROFILE_KEY]
    )
    second_best_candidate = F.when(
        member["orbit"] != best["orbit"], F.greatest(member, best)
    )
    events_with_best = stage(order.with_earlier_minimum(events, "best", member))
    match = F.when(best["orbit"] != F.col("orbit"), best).otherwise(F.col("second"))
    return (
        order.with_earlier_minimum(events_with_best, "second", second_best_candidate)
        .filter(member.isNull())
        .withColumns({f"match_{name}": match[name] for name in (*PROFILE_KEY, "time")})
    )


def _choose_search_radii(
    candidates: DataFrame, max_radius: float, max_seconds: float
) -> list[float]:
    """Return ascending radii, from one at which the cells are sparse up to ``max_radius``."""
    radii = [max_radius]
    while radii[0] / _RADIUS_GROWTH_FACTOR >= _MIN_RADIUS:
        cell_counts = candidates.groupBy(*_cell_indices(radii[0], max_seconds)).count()
        (mean_occupancy,) = cell_counts.agg(
            F.try_divide(F.sum(F.pow("count", 2)), F.sum("count"))
        ).first()
        if (mean_occupancy or 0) <= _MAX_CELL_OCCUPANCY:
            break
        radii.insert(0, radii[0] / _RADIUS_GROWTH_FACTOR)
    return radii


def _cell_indices(
    radius: float, max_seconds: float, shift: float = 0.0
) -> list[Column]:
    """Return the cell index along each coordinate. Cells are twice as wide as the search limit."""
    limits = {**dict.fromkeys(_SPATIAL_COLUMNS, radius), "time": max_seconds}
    return [
        F.floor(F.col(name) / (2 * limit) + shift) for name, limit in limits.items()
    ]


def _find_nearest_within_radius(
    queries: DataFrame,
    candidates: DataFrame,
    members: DataFrame | None,
    radius: float,
    max_seconds: float,
) -> DataFrame:
    min_indices, max_indices = (
        _cell_indices(radius, max_seconds, shift) for shift in (-0.5, 0.5)
    )
    for name, low, high in zip(_CELL_KEY, min_indices, max_indices):
        queries = queries.withColumn(name, F.explode(F.sequence(low, high)))
    indexed_candidates = candidates.select(
        *[
            cell.alias(name)
            for name, cell in zip(_CELL_KEY, _cell_indices(radius, max_seconds))
        ],
        *[F.col(name).alias(f"match_{name}") for name in candidates.columns],
    )

    dx, dy, dz, seconds_apart = (
        F.col(f"match_{name}") - F.col(name) for name in _COORDINATES
    )
    half_chord = F.sqrt(dx * dx + dy * dy + dz * dz) / (2 * PLANET_RADIUS)
    distance = F.asin(F.least(half_chord, F.lit(1.0))) * (2 * PLANET_RADIUS)
    result_columns = ("match_orbit", "match_leg", "distance", "seconds_apart")
    rounded_distance = F.floor(F.col("distance") + 0.5)
    pairs = (
        queries.join(indexed_candidates.hint("merge"), _CELL_KEY)
        .withColumn("distance", distance)
        .filter(F.col("distance") <= radius)
    )
    if members is not None:
        resolved = _resolve_cluster_matches(
            pairs.filter(F.isnull("match_orbit")), members, max_seconds
        )
        pairs = pairs.unionByName(resolved, allowMissingColumns=True)
    return (
        pairs.withColumn("seconds_apart", seconds_apart)
        .filter(
            (F.col("match_orbit") != F.col("orbit"))
            & (F.abs("seconds_apart") <= max_seconds)
        )
        .groupBy(*PROFILE_KEY)
        .agg(F.min(F.struct(rounded_distance, *result_columns)).alias("nearest"))
        .select(*PROFILE_KEY, *[f"nearest.{name}" for name in result_columns])
    )
