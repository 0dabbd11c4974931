"""Repeatable synthetic traffic: validate run requests, generate rows, render log lines.

Every random choice is a 64-bit hash of (draw key, field name, row index), so a
run's rows are the same under any partitioning and on any cluster size.
Generation is split into chunks of ``CHUNK_ROWS`` rows; the chunk list is spread
over the cluster with an explicit partition count, so a run of billions of
rows is generated by many tasks and no rows pass through the Spark driver.

Weighted choices use the profile's integer weights: a draw ``r`` uniform in
``[0, total)`` picks the first value whose running weight exceeds ``r``, so a
zero weight is never drawn.  The profile table is a small parameter table of
fixed size; it is compiled into ``CASE`` expressions so every draw runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows per generation chunk.
CHUNK_ROWS = 1 << 16
#: Fields a usable profile must offer with positive weight.
PROFILE_FIELDS = ["url", "method", "status"]

NORMAL_COLUMNS = ["run_id", "row_index", "ip", "timestamp", "method", "url", "status", "bytes"]


def known_profiles(profiles: DataFrame) -> DataFrame:
    """Profile names with at least one positively weighted row for each of url, method and status."""
    positive = F.col("weight") > 0
    return (profiles.groupBy("profile")
            .agg(*[F.count_if(positive & (F.col("field") == f)).alias(f) for f in PROFILE_FIELDS])
            .where(" AND ".join(f"{f} > 0" for f in PROFILE_FIELDS))
            .select("profile"))


def validate_synth_runs(runs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each run request with ``valid`` and the first failed check as ``reason`` (NULL when valid).

    Checks in order: unknown_profile, negative_requests, and for runs with an
    attack: unknown_attack_profile, bad_attack_share, no_attackers,
    attack_longer_than_run, attack_outside_run.
    """
    known = known_profiles(profiles)
    k1 = known.select(F.col("profile").alias("_known"))
    k2 = known.select(F.col("profile").alias("_known_attack"))
    j = (runs.join(k1, runs["profile"] == k1["_known"], "left")
         .join(k2, runs["attack_profile"] == k2["_known_attack"], "left"))
    attack = F.col("attack_profile").isNotNull()
    share = F.col("attack_share")
    length = F.col("attack_duration_seconds")
    offset = F.col("attack_offset_seconds")
    reason = (F.when(F.col("_known").isNull(), "unknown_profile")
              .when(F.col("num_requests") < 0, "negative_requests")
              .when(attack & F.col("_known_attack").isNull(), "unknown_attack_profile")
              .when(attack & (share.isNull() | (share < 0) | (share > 1)), "bad_attack_share")
              .when(attack & (F.col("attacker_count").isNull() | (F.col("attacker_count") < 1)), "no_attackers")
              .when(attack & (length.isNull() | (length > F.col("duration_seconds"))), "attack_longer_than_run")
              .when(attack & offset.isNotNull() & ((offset < 0) | (offset + length > F.col("duration_seconds"))),
                    "attack_outside_run"))
    return j.select(*runs.columns, reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


def profile_choices(profiles: DataFrame) -> DataFrame:
    """Per (profile, field): total positive weight and the choices with their running weights."""
    w = (Window.partitionBy("profile", "field").orderBy("value")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cdf = (profiles.where(F.col("weight") > 0)
           .select("profile", "field", "value", "weight", "min_bytes", "max_bytes")
           .withColumn("hi", F.sum(F.col("weight").cast("bigint")).over(w)))
    return (cdf.groupBy("profile", "field")
            .agg(F.sum(F.col("weight").cast("bigint")).alias("total"),
                 F.array_sort(F.collect_list(F.struct("hi", "value", "min_bytes", "max_bytes"))).alias("choices")))


def compiled_choices(profiles: DataFrame) -> dict:
    """The positively weighted choices of every (profile, field), read from the small profile table.

    Returns ``{(profile, field): (total, [(running_weight, value, min_bytes, max_bytes), ...])}``.
    """
    out = {}
    for r in profile_choices(profiles).collect():
        out[(r["profile"], r["field"])] = (
            r["total"], [(c["hi"], c["value"], c["min_bytes"], c["max_bytes"]) for c in r["choices"]])
    return out


def _hash(*parts) -> Column:
    return F.xxhash64(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def _draw(field: str, bound: Column) -> Column:
    """Uniform integer in [0, bound) for this run's draw key and row."""
    return F.pmod(_hash(F.col("draw_key"), field, F.col("row_index")), bound)


def _uniform(field: str) -> Column:
    """Uniform double in [0, 1) for this run's draw key and row."""
    h = _hash(F.col("draw_key"), field, F.col("row_index"))
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def _choice_index(choices: dict, profile_col: str, field: str) -> Column:
    """1-based index of the drawn choice of ``field`` in ``_choice_table(field)``, by the row's profile.

    One integer draw per row against the profile's total weight, then a small
    ``CASE`` over the running weights.
    """
    keyed = [(p, total, entries) for (p, f), (total, entries) in sorted(choices.items()) if f == field]
    if not keyed:
        return F.lit(None).cast("int")
    total = None
    for p, t, _ in keyed:
        cond = F.col(profile_col) == p
        total = F.when(cond, F.lit(t)) if total is None else total.when(cond, F.lit(t))
    r = _draw(field, total)
    index, base = None, 0
    for p, _, entries in keyed:
        inner = None
        for i, (hi, _value, _lo, _hi) in enumerate(entries):
            inner = F.when(r < hi, F.lit(base + i + 1)) if inner is None else inner.when(r < hi, F.lit(base + i + 1))
        base += len(entries)
        cond = F.col(profile_col) == p
        index = F.when(cond, inner) if index is None else index.when(cond, inner)
    return index


def _choice_table(choices: dict, field: str) -> dict[str, Column]:
    """Constant arrays of the choices of ``field`` (value, min_bytes, max_bytes), in index order."""
    flat = [e for (p, f), (_, entries) in sorted(choices.items()) if f == field for e in entries]
    return {
        "value": F.array(*[F.lit(v).cast("string") for _, v, _, _ in flat]),
        "min_bytes": F.array(*[F.lit(lo).cast("bigint") for _, _, lo, _ in flat]),
        "max_bytes": F.array(*[F.lit(hi).cast("bigint") for _, _, _, hi in flat]),
    }


def _with_choice_indexes(rows: DataFrame, choices: dict, profile_col: str, prefix: str) -> DataFrame:
    """Add one index column per field; later projections look values up by index.

    Keeping the index in its own column stops the draw from being repeated in
    every lookup, which keeps each generated method small.
    """
    return rows.withColumns({f"{prefix}{f}_k": _choice_index(choices, profile_col, f) for f in PROFILE_FIELDS})


def _octet(field: str, low: int) -> Column:
    return (F.lit(low) + _draw(field, F.lit(256 - low))).cast("string")


def _rows(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """One row per (run, row_index) for runs carrying ``num_requests``; generated across the cluster."""
    n = F.col("num_requests")
    chunks = F.when(n > 0, F.sequence(F.lit(0).cast("bigint"), F.ceil(n / CHUNK_ROWS).cast("bigint") - 1))
    per_chunk = (runs.select("*", F.explode(F.coalesce(chunks, F.array().cast("array<bigint>"))).alias("_chunk"))
                 .repartition(spark.sparkContext.defaultParallelism, "run_id", "_chunk"))
    lo = F.col("_chunk") * CHUNK_ROWS
    hi = F.least((F.col("_chunk") + 1) * CHUNK_ROWS, n) - 1
    return per_chunk.select("*", F.explode(F.sequence(lo, hi)).alias("row_index")).drop("_chunk")


def _offset_seconds() -> Column:
    """Seconds after the run start of row ``row_index``: floor(row_index * duration / rows).

    Exact 64-bit arithmetic when rows * duration fits in a long (every
    realistic run), 38-digit decimals otherwise.
    """
    fits = F.col("num_requests") <= F.lit((1 << 62) - 1) / F.greatest(F.abs(F.col("duration_seconds")), F.lit(1))
    exact = F.expr("CAST(CAST(row_index AS DECIMAL(38,0)) * duration_seconds DIV num_requests AS BIGINT)")
    fast = F.expr("(row_index * duration_seconds) DIV num_requests")
    return F.when(fits, fast).otherwise(exact)


def _normal_fields(choices: dict, prefix: str = "") -> dict[str, Column]:
    """Method, url, status and bytes from the index columns added by ``_with_choice_indexes``."""
    def pick(field: str, attr: str) -> Column:
        return F.element_at(_choice_table(choices, field)[attr], F.col(f"{prefix}{field}_k"))

    lo, hi = pick("url", "min_bytes"), pick("url", "max_bytes")
    return {
        "method": pick("method", "value"),
        "url": pick("url", "value"),
        "status": pick("status", "value").try_cast("int"),
        "bytes": lo + _draw("bytes", hi - lo + 1),
    }


def generate_normal_traffic(spark: SparkSession, runs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rows of every valid run without an attack, drawn from its profile.

    ``timestamp`` is the run start plus floor(row_index * duration / rows)
    seconds; ``ip`` is a fresh dotted IPv4 address per row (outer octets 1-255,
    inner 0-255); method, url and status are independent weighted draws and
    bytes is uniform between the drawn url's size bounds.
    """
    valid = validate_synth_runs(runs, profiles).where(F.col("valid") & F.col("attack_profile").isNull())
    choices = compiled_choices(profiles)
    rows = _with_choice_indexes(_rows(spark, valid), choices, "profile", "")
    ip = F.concat_ws(".", _octet("ip1", 1), _octet("ip2", 0), _octet("ip3", 0), _octet("ip4", 1))
    ts = F.timestamp_micros(F.unix_micros("start_at") + _offset_seconds() * 1_000_000)
    fields = _normal_fields(choices)
    return rows.select("run_id", "row_index", ip.alias("ip"), ts.alias("timestamp"),
                       *[v.alias(k) for k, v in fields.items()])


def _attack_offset() -> Column:
    """Window start after the run start: the given offset, else a per-run uniform whole number."""
    span = F.col("duration_seconds") - F.col("attack_duration_seconds") + 1
    drawn = F.pmod(_hash(F.col("draw_key"), "attack_offset"), F.greatest(span, F.lit(1)))
    return F.coalesce(F.col("attack_offset_seconds"), drawn)


def _attacker_ip() -> Column:
    """Uniform pick from a per-run pool of ``attacker_count`` distinct IPv4 addresses.

    The pool is a block of consecutive addresses at a per-run random base in
    1.0.0.0-223.255.255.255, so its members are distinct by construction.
    """
    first, end = 1 << 24, 224 << 24
    base = F.lit(first) + F.pmod(_hash(F.col("draw_key"), "attacker_pool"), F.lit(end - first) - F.col("attacker_count"))
    addr = base + _draw("attacker", F.col("attacker_count").cast("bigint"))
    return F.concat_ws(".", *[F.pmod(F.shiftright(addr, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])


def generate_mixed_traffic(spark: SparkSession, runs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rows of every valid run with an attack: normal rows, some replaced by attack rows in one window.

    Inside the window (both ends included) a row is an attack row with
    probability ``attack_share``; it takes its address from the run's attacker
    pool and its method, url, status and size from the attack profile.  The row
    count stays ``num_requests``.
    """
    valid = validate_synth_runs(runs, profiles).where(F.col("valid") & F.col("attack_profile").isNotNull())
    choices = compiled_choices(profiles)
    rows = _rows(spark, valid).withColumn("_off", _offset_seconds()).withColumn("_win", _attack_offset())
    rows = _with_choice_indexes(_with_choice_indexes(rows, choices, "profile", ""), choices, "attack_profile", "a_")
    in_window = (F.col("_off") >= F.col("_win")) & (F.col("_off") <= F.col("_win") + F.col("attack_duration_seconds"))
    is_attack = in_window & (_uniform("attack") < F.col("attack_share"))
    normal_ip = F.concat_ws(".", _octet("ip1", 1), _octet("ip2", 0), _octet("ip3", 0), _octet("ip4", 1))
    ts = F.timestamp_micros(F.unix_micros("start_at") + F.col("_off") * 1_000_000)
    normal, attack = _normal_fields(choices, ""), _normal_fields(choices, "a_")
    tagged = rows.withColumn("is_attack", is_attack)
    pick = {k: F.when(F.col("is_attack"), attack[k]).otherwise(normal[k]) for k in normal}
    return tagged.select("run_id", "row_index",
                         F.when(F.col("is_attack"), _attacker_ip()).otherwise(normal_ip).alias("ip"),
                         ts.alias("timestamp"), *[v.alias(k) for k, v in pick.items()], "is_attack")


def format_log_lines(rows: DataFrame) -> DataFrame:
    """Render request rows as Common Log Format lines, in UTC whatever the session time zone.

    ``ip - - [dd/MMM/yyyy:HH:mm:ss +0000] "METHOD url HTTP/1.1" status bytes``
    """
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("timestamp").cast("timestamp_ntz"))
    value = F.concat(F.col("ip"), F.lit(" - - ["), F.date_format(utc_wall, "dd/MMM/yyyy:HH:mm:ss"),
                     F.lit(' +0000] "'), F.col("method"), F.lit(" "), F.col("url"), F.lit(' HTTP/1.1" '),
                     F.col("status").cast("string"), F.lit(" "), F.col("bytes").cast("string"))
    return rows.select("run_id", "row_index", value.alias("value"))
