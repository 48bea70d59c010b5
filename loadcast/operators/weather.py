"""Weather reports to hourly features, station assignment and the load join.

Reports keep their station's wall clock: the time text is parsed as printed
and any UTC offset is dropped, matching how load times are read. Measures
get canonical names; NaN becomes null so a missing value is always null;
extreme-heat and extreme-cold flags come from the reported temperature.

Weather is attached to load through the series' nearest station. The join is
on ``(station_id, ts)``, so each station's reports are shuffled once, however
many series the station serves, and never copied per series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.calendar import as_date, between_ntz, hour_bounds
from loadcast.functions.geo import haversine_km, unit_vector
from loadcast.functions.parse import text_dated_within, wall_clock
from loadcast.functions.weather import extreme_cold, extreme_heat, nan_to_null
from loadcast.schema import (
    DEFAULT_END, DEFAULT_START, EARTH_RADIUS_KM, FLAGS, MEASURE_NAMES, MEASURES, SERIES,
    STATION, TS, WEATHER_FEATURES,
)


def parse_report_time(obs: DataFrame, time_col: str = "time") -> DataFrame:
    """station_id, the raw time text and its wall-clock ``ts`` (null when unparseable)."""
    return obs.select(STATION, time_col, wall_clock(time_col).alias(TS))


def resolve_time_column(df: DataFrame) -> str:
    """The report time column: ``time`` if present, otherwise ``date``."""
    for name in ("time", "date"):
        if name in df.columns:
            return name
    raise ValueError(f"weather reports have neither a 'time' nor a 'date' column: {df.columns}")


def reports_within(obs: DataFrame, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Reports whose time text may fall on the days ``start_date`` through ``end_date``.

    A superset of the reports in those days, found from the raw text so that
    Parquet skips row groups outside them; callers still filter on parsed time.
    """
    time_col = resolve_time_column(obs)
    return obs.where(text_dated_within(time_col, as_date(start_date), as_date(end_date)))


def normalize_weather(obs: DataFrame, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Parsed ``ts`` and canonical measure names; unused columns dropped, values unchanged.

    Measures the source lacks are simply absent here; :func:`conform_weather`
    fills them for training.
    """
    time_col = resolve_time_column(obs)
    present = [raw for raw in MEASURE_NAMES if raw in obs.columns]
    return obs.select(*keys, wall_clock(time_col).alias(TS),
                      *[F.col(raw).alias(MEASURE_NAMES[raw]) for raw in present])


def weather_flags(obs: DataFrame, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """``ts`` and the two extreme-temperature flags of every report."""
    time_col = resolve_time_column(obs)
    temp = F.col("temp") if "temp" in obs.columns else F.lit(None).cast("double")
    return obs.select(*keys, wall_clock(time_col).alias(TS),
                      extreme_heat(temp).alias(FLAGS[0]), extreme_cold(temp).alias(FLAGS[1]))


def station_weather_features(obs: DataFrame, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Hourly features per report with a parseable time: measures with NaN as null, and flags.

    Every report stays, repeats and second reports included; no hour is filled in.
    Nulls in present measures stay. A measure the source lacks altogether is 0.0,
    except temperature, which stays null (its flags are then 0).
    """
    time_col = resolve_time_column(obs)
    cols = [*keys, wall_clock(time_col).alias(TS)]
    for raw, name in MEASURE_NAMES.items():
        if raw in obs.columns:
            value = nan_to_null(raw)
        else:
            value = F.lit(None).cast("double") if raw == "temp" else F.lit(0.0)
        cols.append(value.alias(name))
    temp = F.col("temp") if "temp" in obs.columns else F.lit(None).cast("double")
    cols += [extreme_heat(temp).alias(FLAGS[0]), extreme_cold(temp).alias(FLAGS[1])]
    return obs.select(*cols).where(F.col(TS).isNotNull())


def conform_weather(features: DataFrame, present: Sequence[str] | None = None,
                    keys: Sequence[str] = (STATION,)) -> DataFrame:
    """The fixed training schema: keys, ts and nine doubles in feature order.

    ``present`` lists the raw measures the source has (default: all seven and
    any canonical column that exists). An absent measure is 0.0 on every row,
    temperature included; a present one keeps its values and its nulls.
    """
    raw_of = {v: k for k, v in MEASURE_NAMES.items()}
    cols = [*keys, TS]
    for name in MEASURES:
        have = name in features.columns and (present is None or raw_of[name] in present)
        cols.append((F.col(name).cast("double") if have else F.lit(0.0)).alias(name))
    for flag in FLAGS:
        cols.append((F.col(flag).cast("double") if flag in features.columns else F.lit(0.0)).alias(flag))
    return features.select(*cols)


def dedupe_weather(features: DataFrame, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """One row per key and hour: the smallest by the seven measures in order, null lowest.

    Flags come from the kept row. ``min`` of a struct is order-independent and
    combines partially before the shuffle.
    """
    kept = F.min(F.struct(*MEASURES, *FLAGS)).alias("_kept")
    return (features.groupBy(*keys, TS).agg(kept)
            .select(*keys, TS, *[F.col(f"_kept.{c}").alias(c) for c in MEASURES + FLAGS]))


def duplicate_hours(obs: DataFrame) -> DataFrame:
    """Station hours with two or more parseable reports: ``n_rows`` and ``n_distinct``.

    Distinct rows compare all raw columns with nulls equal. Counting is two
    grouped aggregations (per distinct row, then per hour), so nothing is
    collected per group.
    """
    raw_cols = obs.columns
    ts = wall_clock(resolve_time_column(obs))
    per_row = (obs.where(ts.isNotNull()).groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("_k"))
               .select(STATION, wall_clock(resolve_time_column(obs)).alias(TS), "_k"))
    return (per_row.groupBy(STATION, TS)
            .agg(F.sum("_k").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") >= 2))


def nearest_station(series: DataFrame, stations: DataFrame, key: str = SERIES,
                    radius_km: float = EARTH_RADIUS_KM, cell: float | None = None) -> DataFrame:
    """Each located point's nearest station by haversine distance; ties to the lowest station_id.

    Exact, without comparing every point with every station. Points and stations
    are placed on the unit sphere and bucketed into cubes of edge ``s``. A point
    is compared only with stations in its own and the 26 neighbouring cubes; any
    station outside them is at least ``s`` away in straight-line (chord) distance,
    so a best candidate closer than ``s`` is the true nearest, ties included.
    Points not settled this way are retried with cubes twice as large; at edge 2
    the neighbourhood holds the whole sphere, so every point is settled.

    Output: key, station_id, distance_km. Points without coordinates are absent.
    """
    pts = (series.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
           .select(key, "lat", "lon"))
    pts = pts.select(key, "lat", "lon",
                     *[c.alias(n) for c, n in zip(unit_vector(F.col("lat"), F.col("lon")), "xyz")])
    st = (stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
          .select(STATION, F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")))
    st = st.select("*", *[c.alias(f"s_{n}") for c, n in
                          zip(unit_vector(F.col("s_lat"), F.col("s_lon")), "xyz")])
    if cell is None:
        n_stations = st.count()
        if n_stations == 0:
            return pts.select(key, F.lit(None).cast("bigint").alias(STATION),
                              F.lit(None).cast("double").alias("distance_km")).limit(0)
        # About one to two stations per cube on average.
        cell = 1.5 * math.sqrt(4 * math.pi / n_stations)
    s = min(cell, 2.0)
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    settled = []
    pending = pts
    while True:
        final = s >= 2.0
        st_cells = st.select("*", *[F.floor(F.col(f"s_{n}") / s).alias(f"c{n}") for n in "xyz"])
        probe = pending.select(key, "lat", "lon", "x", "y", "z",
                               *[F.floor(F.col(n) / s).alias(f"b{n}") for n in "xyz"])
        for n in "xyz":
            probe = probe.withColumn(f"o{n}", F.explode(offsets))
        probe = probe.select(key, "lat", "lon", "x", "y", "z",
                             *[(F.col(f"b{n}") + F.col(f"o{n}")).alias(f"c{n}") for n in "xyz"])
        cand = probe.join(st_cells, ["cx", "cy", "cz"])
        dist = haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"), radius_km)
        chord = F.sqrt(F.pow(F.col("x") - F.col("s_x"), 2) + F.pow(F.col("y") - F.col("s_y"), 2)
                       + F.pow(F.col("z") - F.col("s_z"), 2))
        best = (cand.select(key, STATION, dist.alias("distance_km"), chord.alias("chord"))
                .groupBy(key)
                .agg(F.min(F.struct("distance_km", STATION, "chord")).alias("b"))
                .select(key, "b.*"))
        done = best if final else best.where(F.col("chord") < s * (1 - 1e-9))
        done = done.select(key, STATION, "distance_km")
        if final:
            settled.append(done)
            break
        done = done.checkpoint()
        settled.append(done)
        pending = pending.join(done.select(key), key, "left_anti").checkpoint()
        if pending.isEmpty():
            break
        s *= 2
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def weather_for_location(assignment: DataFrame, obs: DataFrame, start_date=DEFAULT_START,
                         end_date=DEFAULT_END, key: str = SERIES,
                         check_nonempty: bool = True) -> DataFrame:
    """Raw reports of each point's assigned station from start 00:00 to end 23:00.

    Output: key, station_id, ts and the seven raw measures as delivered. Raises
    ValueError when no report falls in the period.
    """
    lo, hi = hour_bounds(start_date, end_date)
    time_col = resolve_time_column(obs)
    raw = [c for c in MEASURE_NAMES if c in obs.columns]
    reports = (reports_within(obs, start_date, end_date).select(STATION, wall_clock(time_col).alias(TS), *raw)
               .where(between_ntz(TS, lo, hi)))
    out = assignment.select(key, STATION).join(reports, STATION).select(key, STATION, TS, *raw)
    if check_nonempty and out.isEmpty():
        raise ValueError(f"no weather report between {lo} and {hi}")
    return out


def weather_features_for(assignment: DataFrame, features: DataFrame, start_date=DEFAULT_START,
                         end_date=DEFAULT_END, key: str = SERIES,
                         check_nonempty: bool = True) -> DataFrame:
    """Station features copied to each assigned point, from start 00:00 to end 23:00.

    This materialises one row per point and report, the per-series feature
    table a user asks for; joins to load should use :func:`join_weather`, which
    does not copy reports per series.
    """
    lo, hi = hour_bounds(start_date, end_date)
    feats = features.where(between_ntz(TS, lo, hi))
    out = (assignment.select(key, STATION).join(feats, STATION)
           .select(key, TS, *MEASURES, *FLAGS))
    if check_nonempty and out.isEmpty():
        raise ValueError(f"no weather report between {lo} and {hi}")
    return out


def join_weather(load: DataFrame, assignment: DataFrame | None, features: DataFrame | None,
                 start_date=DEFAULT_START, end_date=DEFAULT_END, key: str = SERIES,
                 fill: float = 0.0) -> DataFrame:
    """Left join of load hours to their station's features on equal wall-clock ts.

    k reports for an hour give k rows; an hour without weather, or a series
    without a station, gives one row. The nine weather columns are doubles and
    unmatched hours and null cells become ``fill``. Without a weather source
    (``features`` is None) every weather column is ``fill``. Without an assignment
    the features are those of one location, matched to all load on ts alone.
    """
    if features is None:
        return absent_weather(load, fill)
    lo, hi = hour_bounds(start_date, end_date)
    if STATION not in features.columns:
        features = features.withColumn(STATION, F.lit(None).cast("bigint"))
    feats = conform_weather(features.where(between_ntz(TS, lo, hi)))
    if assignment is None:
        joined = load.join(feats.drop(STATION), TS, "left")
        return joined.select(*load.columns, *[F.coalesce(F.col(c).cast("double"), F.lit(fill)).alias(c)
                                              for c in WEATHER_FEATURES])
    located = load.join(assignment.select(key, STATION), key, "left")
    joined = located.join(feats, [STATION, TS], "left")
    return joined.select(*load.columns,
                         *[F.coalesce(F.col(c).cast("double"), F.lit(fill)).alias(c)
                           for c in WEATHER_FEATURES])


def absent_weather(load: DataFrame, fill: float = 0.0) -> DataFrame:
    """The nine weather columns as constant ``fill`` (0.0); no weather table is read."""
    return load.withColumns({c: F.lit(float(fill)) for c in WEATHER_FEATURES})


def join_weather_by_instant(load: DataFrame, series: DataFrame, assignment: DataFrame, features: DataFrame,
                            stations: DataFrame, key: str = SERIES, fill: float = 0.0) -> DataFrame:
    """Left join of load hours to their station's features at the same instant, with its UTC time ts_utc.

    ``series`` and ``stations`` give the time zone (tz_name) of each wall clock. A clock time that
    a change repeats or skips takes the offset before the change. Otherwise as :func:`join_weather`.
    """
    utc = F.convert_timezone(F.col("tz_name"), F.lit("UTC"), F.col(TS)).alias("ts_utc")
    placed = (load.join(series.select(key, "tz_name"), key, "left").select(*load.columns, utc)
              .join(assignment.select(key, STATION), key, "left"))
    reports = (conform_weather(features).join(stations.select(STATION, "tz_name"), STATION)
               .select(STATION, utc, *WEATHER_FEATURES))
    return placed.join(reports, [STATION, "ts_utc"], "left").select(
        *load.columns, "ts_utc", *[F.coalesce(F.col(c), F.lit(fill)).alias(c) for c in WEATHER_FEATURES])


def stations_around(series: DataFrame, stations: DataFrame, k: int = 4, max_km: float = 100.0,
                    key: str = SERIES) -> DataFrame:
    """Each located point's ``k`` nearest stations within ``max_km``: key, station_id, distance_km and rank from 1.

    Ties go to the lowest station_id. Points and stations are placed on the unit sphere and bucketed
    into cubes as wide as the limit, so a point is compared only with stations in its own and the
    neighbouring cubes. A station listed twice in ``stations`` takes two ranks.
    """
    width = min(2.0, 2 * math.sin(min(max_km / (2 * EARTH_RADIUS_KM), math.pi / 2)) * (1 + 1e-9)) or 1e-9

    def placed(df: DataFrame, names: Sequence[str], near: bool) -> DataFrame:
        df = df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*names, "lat", "lon")
        for axis, place in zip("xyz", unit_vector(F.col("lat"), F.col("lon")), strict=True):
            cube = F.floor(place / width)
            df = df.withColumn(axis, F.explode(F.array(cube - 1, cube, cube + 1)) if near else cube)
        return df

    points = placed(series, [key], near=True)
    other = placed(stations, [STATION], near=False).withColumnsRenamed({"lat": "s_lat", "lon": "s_lon"})
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"))
    rank = F.row_number().over(Window.partitionBy(key).orderBy("distance_km", STATION))
    return (points.join(other, ["x", "y", "z"]).select(key, STATION, distance.alias("distance_km"))
            .where(F.col("distance_km") <= max_km).withColumn("rank", rank).where(F.col("rank") <= k))


def in_utc(rows: DataFrame, zones: DataFrame, key: str) -> DataFrame:
    """``rows`` with ts_utc, its ts read on the wall clock of the zone (tz_name) that ``zones`` gives for the key."""
    zone = zones.select(key, F.col("tz_name").alias("_zone"))
    utc = F.convert_timezone(F.col("_zone"), F.lit("UTC"), F.col(TS))
    return rows.join(zone, key, "left").withColumn("ts_utc", utc).drop("_zone")


def join_weather_with_backup(load: DataFrame, series: DataFrame, stations: DataFrame, features: DataFrame,
                             k: int = 4, max_km: float = 100.0, key: str = SERIES, fill: float = 0.0) -> DataFrame:
    """Load hours with the weather at their place, each measure from the nearest station that reports it.

    Stations are those of :func:`stations_around`; times match as instants. Of several reports of a
    station for one instant the smallest counts (see :func:`dedupe_weather`). Adds the nine weather
    columns as doubles and temperature_station_id, null without a temperature. Flags follow from that
    temperature. What no station reports, and all of a series without a place, is ``fill``; flags are
    then 0.0. One row for each row of ``load``, whose key and ts are unique.
    """
    reports = dedupe_weather(in_utc(features, stations, STATION).drop(TS).withColumnRenamed("ts_utc", TS)).select(
        STATION, F.col(TS).alias("ts_utc"), *MEASURES)
    around = stations_around(series, stations, k, max_km, key).select(key, STATION, "rank")
    asked = in_utc(load, series, key).join(around, key)
    best = {m: F.min(F.when(F.col(m).isNotNull(), F.struct("rank", m, STATION))).alias(m) for m in MEASURES}
    found = (asked.select(key, TS, "ts_utc", STATION, "rank").join(reports, [STATION, "ts_utc"])
             .groupBy(key, TS).agg(*best.values())
             .select(key, TS, *[F.col(f"{m}.{m}").alias(m) for m in MEASURES],
                     F.col(f"{MEASURES[0]}.{STATION}").alias(f"{MEASURES[0]}_station_id")))
    flags = {FLAGS[0]: extreme_heat(MEASURES[0]).cast("double"), FLAGS[1]: extreme_cold(MEASURES[0]).cast("double")}
    return load.join(found, [key, TS], "left").select(
        *load.columns, *[F.coalesce(F.col(m), F.lit(fill)).alias(m) for m in MEASURES],
        *[c.alias(name) for name, c in flags.items()], f"{MEASURES[0]}_station_id")


def last_reports(times: DataFrame, reports: DataFrame, max_age_hours: float = 3, keys: Sequence[str] = (STATION,),
                 chunk_hours: int = 24 * 28) -> DataFrame:
    """For each key and ts of ``times``, the latest of the ``reports`` that isn't later or older than the limit.

    One sort runs over both tables. It is done apart for each key and stretch of ``chunk_hours``, and
    reports near the end of a stretch are repeated in those that they can still reach, so no task holds
    more than a stretch. Returns the keys, ts, report_ts and the reports' other columns; times without a
    report are absent. ``reports`` has one row for each key and ts, and repeated ``times`` count once.
    """
    values = [c for c in reports.columns if c not in (*keys, TS)]
    reach = F.make_dt_interval(secs=F.lit(float(max_age_hours) * 3600))
    stretch = "CAST(FLOOR(timestampdiff(SECOND, TIMESTAMP_NTZ'2000-01-01', {}) / " + str(chunk_hours * 3600) + ") AS BIGINT)"
    asked = times.select(*keys, TS).distinct().select(
        *keys, TS, F.expr(stretch.format(TS)).alias("_part"), F.lit(None).cast(reports.select(
            F.struct(F.col(TS).alias("report_ts"), *values).alias("r")).schema["r"].dataType).alias("_report"))
    given = (reports.where(F.col(TS).isNotNull()).withColumn("_until", F.col(TS) + reach)
             .select(*keys, TS, F.explode(F.expr(f"sequence({stretch.format(TS)}, {stretch.format('_until')})")).alias("_part"),
                     F.struct(F.col(TS).alias("report_ts"), *values).alias("_report")))
    # At one ts the report comes first, so that a time finds a report of its own hour.
    order = Window.partitionBy(*keys, "_part").orderBy(TS, F.col("_report").isNull())
    latest = F.last("_report", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (given.unionByName(asked).withColumn("_latest", latest).where(F.col("_report").isNull())
            .where(F.col("_latest.report_ts") + reach >= F.col(TS)).select(*keys, TS, "_latest.*"))


def join_last_weather(load: DataFrame, assignment: DataFrame, features: DataFrame, max_age_hours: float = 3,
                      key: str = SERIES, fill: float = 0.0) -> DataFrame:
    """Load hours with their station's latest report at that time, unless it is older than the limit.

    Adds report_ts and the nine weather columns as doubles, all from that one report; its null cells are
    ``fill``, and so are all nine without a report. ``features`` has one row for each station and ts.
    The sort runs over the distinct hours of each station, however many series it serves.
    """
    placed = load.join(assignment.select(key, STATION), key, "left")
    found = last_reports(placed.where(F.col(STATION).isNotNull()), conform_weather(features), max_age_hours)
    return placed.join(found, [STATION, TS], "left").select(
        *load.columns, "report_ts", *[F.coalesce(F.col(c), F.lit(fill)).alias(c) for c in WEATHER_FEATURES])
