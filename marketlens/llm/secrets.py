"""Secrets in texts, with the parts of multipart credentials linked by an interval join.

Three kinds of secrets stand on their own: values assigned to a telling name, cloud access identifiers, and long runs of
hexadecimal digits. A bare random-looking string is too weak to report alone. It is reported, as kind ``linked``, only if
a complementary part of the same credential stands close by in the same document: an access identifier, a named account,
or an endpoint. The password in front of a URL's host is completed by that host, so it is always reported as ``linked``.

Everything is expressed in DataFrame operations. Spark has no function for the places of all matches, so they are summed
up from the lengths of the matches and of the text between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Kinds that are reported wherever they stand: pattern, group whose length counts, and its least length.
SECRETS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}

#: Parts that only matter together.
PARTS = {
    "account": (r"""(?i:user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+""", 0, 1),
    "endpoint": (r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""", 0, 1),
    "weak": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}", 0, 20),
    # What follows the user's name and a colon, or a random-looking string alone. The short first condition rules out most
    # places before the longer ones are tried.
    "password": (
        r"""(?<=[:/])(?:(?<=[a-z0-9+.-]://[^\s"'<>/?#@:]{0,100}:)[^\s"'<>/?#@]+"""
        r"""|(?<=[a-z0-9+.-]://)(?=[A-Za-z+_-]*[0-9])(?=[a-z0-9+_-]*[A-Z])[A-Za-z0-9+_-]{20,})(?=:?@[^\s"'<>/?#@])""", 0, 1
    ),
}


def _matches(pattern: str, group: int, least: int) -> F.Column:
    """Of each match: the length of the text before it since the last match, its own length, and whether it counts."""
    text, regex = F.coalesce("text", F.lit("")), F.lit(pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    counted = F.regexp_extract_all(text, regex, F.lit(group)) if group else whole
    return F.when(text.rlike(pattern), F.zip_with(
        F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(whole)), whole,
                   lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"))),
        counted,
        lambda lengths, value: F.struct(lengths["gap"].alias("gap"), lengths["size"].alias("size"),
                                        (F.length(value) >= least).alias("valid")),
    ))


def _spans(found: DataFrame, kinds: list[str]) -> DataFrame:
    """``row, kind, start, end`` of the valid matches; code points, end exclusive."""
    rows = None
    for kind in kinds:
        some = found.where(F.col(kind).isNotNull()).select("row", F.lit(kind).alias("kind"), F.posexplode(kind))
        rows = some if rows is None else rows.unionByName(some)
    upto = Window.partitionBy("row", "kind").orderBy("pos")
    end = F.sum(F.col("col.gap") + F.col("col.size")).over(upto)
    return rows.withColumn("end", end).where("col.valid").select(
        "row", "kind", (F.col("end") - F.col("col.size")).alias("start"), "end"
    )


def _linked(spans: DataFrame, reach: int) -> DataFrame:
    """Weak strings with a complementary part at most ``reach`` characters before or after them.

    Both sides are dealt to stretches of ``reach`` characters of their document, so each string meets only its
    neighbours.
    """
    stretch = lambda place: F.floor(F.col(place) / reach)
    weak = spans.where("kind = 'weak'").withColumn("stretch", F.explode(F.array_distinct(F.array(
        stretch("start") - 1, stretch("start"), stretch("end"), stretch("end") + 1))))
    parts = spans.where("kind in ('access', 'account', 'endpoint')").select(
        "row", F.col("start").alias("part_start"), F.col("end").alias("part_end"),
        F.explode(F.array_distinct(F.array(stretch("start"), stretch("end")))).alias("stretch"))
    gap = F.greatest(F.col("part_start") - F.col("end"), F.col("start") - F.col("part_end"))
    near = weak.join(parts, ["row", "stretch"]).where(gap.between(0, reach))
    return near.select("row", F.lit("linked").alias("kind"), "start", "end").distinct()


def _outside(spans: DataFrame, others: DataFrame) -> DataFrame:
    """Those ``spans`` that overlap none of the ``others``."""
    taken = others.select(F.col("row").alias("in_row"), F.col("start").alias("from"), F.col("end").alias("to"))
    return spans.join(taken, (F.col("row") == F.col("in_row")) & (F.col("start") < F.col("to")) & (F.col("end") > F.col("from")), "left_anti")


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Secrets in every text of ``docs`` (``doc_id``, ``text``), one row per document.

    Returns ``doc_id``, ``secrets``, an array of ``struct<start, kind_order, kind, end>`` in the order of places. Places
    count code points and ends are exclusive. A null text is empty; repeated rows are searched one by one.
    """
    kinds = SECRETS | PARTS
    found = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id",
            *[_matches(*rule).alias(kind) for kind, rule in kinds.items()],
        ),
        "secret-parts",
    )
    spans = stored(_spans(found, list(kinds)), "secret-spans")
    strong = spans.where(F.col("kind").isin(list(SECRETS)))
    passwords = spans.where("kind = 'password'").withColumn("kind", F.lit("linked"))
    passwords = _outside(passwords, strong)
    linked = passwords.unionByName(_outside(_linked(spans, reach), strong.unionByName(passwords)))
    order = F.array_position(F.array(*map(F.lit, [*SECRETS, "linked"])), F.col("kind")).cast("int")
    secrets = strong.unionByName(linked).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", order.alias("kind_order"), "kind", "end"))).alias("secrets")
    )
    return found.select("row", "doc_id").join(secrets, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array().cast(secrets.schema["secrets"].dataType)).alias("secrets")
    )
