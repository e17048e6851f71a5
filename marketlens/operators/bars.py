"""Landing and checking end-of-day price bars.

``clean_daily_bars`` is the one place where vendor bars become *session bars*:
one current typed row per symbol and weekday.  Every other job reads bars
through it, so revisions, repeats and NaN are handled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.functions.dates import is_weekend
from marketlens.functions.parsing import nan_to_null
from marketlens.functions.prices import percent_change

BAR_COLUMNS = ["symbol", "bar_date", "open", "high", "low", "close", "volume", "ingested_at"]
PRICE_COLUMNS = ["open", "high", "low", "close"]


def _typed(bars: DataFrame) -> DataFrame:
    return bars.select(
        "symbol", "bar_date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume", "ingested_at")


def clean_daily_bars(bars: DataFrame) -> DataFrame:
    """One current bar per (symbol, weekday bar_date).

    The winner is the row with the latest ``ingested_at``, then the greatest
    close, then the greatest volume (NULL ranking lowest; NaN is NULL by then).
    ``revision_count`` counts the distinct rows of the pair once exact repeats
    are collapsed.  Prices are kept as given: zero, NULL and inconsistent
    highs stay.  The aggregation is partial on the map side, so a symbol with
    many revisions never lands in one task before it is reduced.
    """
    typed = _typed(bars).where(~is_weekend("bar_date"))
    rank = F.struct("ingested_at", "close", "volume", "open", "high", "low")
    agg = typed.groupBy("symbol", "bar_date").agg(
        F.max(rank).alias("w"),
        F.count_distinct(F.struct(*BAR_COLUMNS)).alias("revision_count"))
    return agg.select(
        "symbol", "bar_date",
        *[F.col(f"w.{c}").alias(c) for c in PRICE_COLUMNS],
        F.col("w.volume").alias("volume"), F.col("w.ingested_at").alias("ingested_at"),
        "revision_count")


def weekend_bar_quarantine(bars: DataFrame) -> DataFrame:
    """Vendor rows dated Saturday or Sunday, with the reason they were held back."""
    return (_typed(bars).where(is_weekend("bar_date"))
            .withColumn("reason", F.lit("weekend")))


def ohlc_consistency_flags(sessions: DataFrame) -> DataFrame:
    """Session bars with at least one price problem, flagged but not removed.

    A comparison with a NULL operand counts as false.
    """
    def cmp(expr):
        return F.coalesce(expr, F.lit(False))

    o, h, l, c = (F.col(x) for x in PRICE_COLUMNS)
    flagged = sessions.select(
        "symbol", "bar_date",
        (cmp(h < o) | cmp(h < c)).alias("high_below_body"),
        (cmp(l > o) | cmp(l > c)).alias("low_above_body"),
        cmp(o == 0).alias("zero_open"),
        (o.isNull() | h.isNull() | l.isNull() | c.isNull()).alias("null_price"))
    return flagged.where("high_below_body OR low_above_body OR zero_open OR null_price")


def missing_sessions(sessions: DataFrame) -> DataFrame:
    """Weekdays strictly between a symbol's first and last bar that have no bar.

    The candidate days are generated per symbol with ``sequence`` and matched
    to the bars with an anti join on (symbol, date), which spreads a busy
    symbol over many shuffle partitions.
    """
    span = sessions.groupBy("symbol").agg(F.min("bar_date").alias("first"), F.max("bar_date").alias("last"))
    days = (span.where(F.datediff("last", "first") > 1)
            .select("symbol", F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1))).alias("missing_date"))
            .where(~is_weekend("missing_date")))
    have = sessions.select("symbol", F.col("bar_date").alias("missing_date"))
    return days.join(have, ["symbol", "missing_date"], "left_anti")


def latest_session(sessions: DataFrame) -> DataFrame:
    """Each symbol's bar with the greatest date, whatever its prices.

    A grouped ``max_by`` keeps only one candidate per symbol and partition
    before the shuffle, so a busy symbol costs no more than a quiet one.
    """
    fields = F.struct("open", "high", "low", "close", "volume")
    return (sessions.groupBy("symbol")
            .agg(F.max("bar_date").alias("bar_date"), F.max_by(fields, "bar_date").alias("b"))
            .select("symbol", "bar_date", "b.open", "b.high", "b.low", "b.close", "b.volume"))


def last_n_bars(sessions: DataFrame, as_of, n: int = 5) -> DataFrame:
    """Each symbol's ``n`` latest bars on or before ``as_of`` and their mean close.

    Session bars hold at most one row per symbol and weekday, so the ranking
    window of a symbol is bounded by the calendar, not by the data volume.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("bar_date").desc())
    ranked = (sessions.where(F.col("bar_date") <= F.lit(as_of).cast("date"))
              .withColumn("position", F.row_number().over(w)).where(F.col("position") <= n))
    means = ranked.groupBy("symbol").agg(F.avg("close").alias("mean_close"))
    return (ranked.join(means, "symbol")
            .select("symbol", F.col("position").cast("int"), "bar_date", "open", "close", "mean_close"))


def first_n_by_date(sessions: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` bars by date, then symbol; a top-k that never sorts the table."""
    first = sessions.orderBy("bar_date", "symbol").limit(n)
    w = Window.orderBy("bar_date", "symbol")
    return (first.withColumn("position", F.row_number().over(w).cast("int"))
            .select("position", "symbol", "bar_date", "open", "close", "volume")
            .orderBy("position"))


VOLUME_MEAN_FALLBACK = 1_000_000.0
VOLUME_STDDEV_FALLBACK = 100_000.0


def volume_stats(rows: DataFrame) -> DataFrame:
    """One row: mean and sample stddev of non-NULL volume with fixed fallbacks."""
    m, s = F.avg("volume"), F.stddev_samp("volume")
    return rows.agg(
        F.when(m.isNull() | (m == 0), F.lit(VOLUME_MEAN_FALLBACK)).otherwise(m).alias("vol_mean"),
        F.when(s.isNull() | (s == 0) | F.isnan(s), F.lit(VOLUME_STDDEV_FALLBACK)).otherwise(s).alias("vol_std"))


def with_volume_scaled(rows: DataFrame) -> DataFrame:
    """Add ``volume_scaled`` against the whole frame's volume statistics.

    The statistics are scalar subqueries over one global aggregate, computed
    once with partial aggregation and then read by every task as constants.
    """
    stats = volume_stats(rows)
    mean = stats.select("vol_mean").scalar()
    std = stats.select("vol_std").scalar()
    return rows.withColumn("volume_scaled", (F.col("volume") - mean) / std)


def volume_zscore(sessions: DataFrame) -> DataFrame:
    return with_volume_scaled(sessions.select("symbol", "bar_date", "volume"))


def change_pct_guarded() -> F.Column:
    """Open-to-close percent change; 0.0 for a NULL or zero open."""
    return percent_change("open", "close", zero_base=0.0).alias("change_pct")


def summary_stats(sessions: DataFrame) -> DataFrame:
    """Per symbol and metric: n, mean, sample stddev, min and max."""
    rows = sessions.select("symbol", F.col("close"), F.col("volume").cast("double").alias("volume"),
                           change_pct_guarded().alias("change_pct"))
    metrics = ("close", "volume", "change_pct")
    aggs = []
    for m in metrics:
        aggs += [F.count(m).alias(f"{m}__n"), F.avg(m).alias(f"{m}__mean"),
                 F.stddev_samp(m).alias(f"{m}__std"), F.min(m).alias(f"{m}__min"), F.max(m).alias(f"{m}__max")]
    wide = rows.groupBy("symbol").agg(*aggs)
    stack = ", ".join(f"'{m}', {m}__n, {m}__mean, {m}__std, {m}__min, {m}__max" for m in metrics)
    long = wide.selectExpr("symbol", f"stack({len(metrics)}, {stack}) as (metric, n, mean, stddev, min, max)")
    return long.select("symbol", "metric", F.col("n").cast("bigint"), "mean",
                       F.when(~F.isnan("stddev"), F.col("stddev")).alias("stddev"), "min", "max")


def top_volume_symbols(sessions: DataFrame, k: int = 10) -> DataFrame:
    """Each date's ``k`` most traded symbols; a date holds one row per symbol."""
    w = Window.partitionBy("bar_date").orderBy(F.col("volume").desc(), F.col("symbol"))
    return (sessions.where(F.col("volume").isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("bar_date", "rank", "symbol", "volume"))


def close_list_volatility(sessions: DataFrame) -> DataFrame:
    """Per symbol and month, sample stddev of the closes; 0.0 under two closes."""
    sd = F.stddev_samp("close")
    return (sessions.groupBy("symbol", F.date_format("bar_date", "yyyy-MM").alias("month"))
            .agg(F.count("close").alias("n_closes"), sd.alias("sd"))
            .select("symbol", "month", "n_closes",
                    F.when(F.col("n_closes") < 2, F.lit(0.0)).otherwise(F.col("sd")).alias("volatility")))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def return_quantiles_approx(sessions: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of open-to-close % change per symbol.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    shuffle carries sketches, never the values; its rank error is below
    ``1 / accuracy`` of the count.
    """
    rows = (sessions.where(F.col("close").isNotNull() & F.col("open").isNotNull() & (F.col("open") != 0))
            .select("symbol", ((F.col("close") - F.col("open")) / F.col("open") * 100).alias("change_pct")))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("change_pct", qs, accuracy).alias("values"))
    return (agg.select("symbol", "n", F.arrays_zip(qs.alias("q"), F.col("values").alias("value")).alias("z"))
            .select("symbol", F.explode("z").alias("p"), "n")
            .select("symbol", F.col("p.q").alias("q"), F.col("p.value").alias("value"), "n"))


def next_close_labels(sessions: DataFrame) -> DataFrame:
    """Next calendar day's close (an equi-join on the next date) and next session's close."""
    nxt = sessions.select("symbol", F.date_sub("bar_date", 1).alias("bar_date"),
                          F.col("close").alias("next_close_calendar"))
    w = Window.partitionBy("symbol").orderBy("bar_date")
    return (sessions.select("symbol", "bar_date", "close")
            .join(nxt, ["symbol", "bar_date"], "left")
            .withColumn("next_close_session", F.lead("close").over(w)))
