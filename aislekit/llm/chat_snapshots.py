"""Chat formatting of logged conversations, after snapshots of the same conversation have been collapsed.

Chat logs often hold a conversation once after every turn.  A running hash over the turns names each prefix of each
conversation.  A conversation that another one continues is dropped by an anti-join, equal ones are kept once, and
what remains is rendered with role markers.  Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aislekit.llm.texts import in_ranges, running_totals
from aislekit.sources.tables import read_table

ORDER = ["unnumbered", "turn", "role", "text"]
PREFIX = ["position", "low", "high", "own"]


def with_prefixes(turns: DataFrame) -> DataFrame:
    """Adds the position of each turn in its conversation and the hash of all turns up to it.

    Turns are taken in order of their number, those without one last; ties go by role, then text.  The hash is the
    sum of one hash a turn that covers its position, in two halves that can't overflow, beside the turn's own hash.
    A turn logged more than once, equal in every column, counts once.
    """
    rows = turns.select("conv_id", F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text").distinct()
    ranged = in_ranges(rows, "conv_id", ORDER)
    placed = running_totals(ranged, "conv_id", ORDER, {"position": F.lit(1).cast("bigint")})
    content = [F.coalesce(c, F.lit("")) for c in ("role", "text")] + [F.col(c).isNull() for c in ("role", "text")]
    hashed = placed.withColumn("own", F.xxhash64("position", *content))
    halves = {"low": F.col("own").bitwiseAND(F.lit((1 << 32) - 1)), "high": F.shiftrightunsigned("own", 32)}
    return running_totals(hashed, "conv_id", ["position"], halves).select("conv_id", "role", "text", *PREFIX)


def maximal(prefixes: DataFrame) -> DataFrame:
    """(conv_id) of the conversations that no other continues; of equal ones, the smallest id."""
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct(*PREFIX)).alias("end")).select("conv_id", "end.*")
    whole = ends.groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("ended"))
    passed = prefixes.groupBy(*PREFIX).agg(F.count("*").alias("reached"))
    continued = whole.drop("conv_id").join(passed, PREFIX).where("reached > ended").select(*PREFIX)
    return whole.join(continued, PREFIX, "left_anti").select("conv_id")


def render(turns: DataFrame, part_turns: int = 256) -> DataFrame:
    """(conv_id, part, n_turns, text): the turns of each conversation with role markers, in order.

    A conversation of over ``part_turns`` turns fills several parts, so no row has to hold an endless log.  Markers
    inside a text are broken up with a space.  A turn without a role is rendered as ``unknown``.
    """
    body = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    piece = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), body, F.lit("<|end|>\n"))
    parts = turns.groupBy("conv_id", F.floor((F.col("position") - 1) / part_turns).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("position", piece.alias("piece")))).alias("pieces"))
    return parts.select("conv_id", "part", F.size("pieces").alias("n_turns"), F.array_join("pieces.piece", "").alias("text"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Collapses the snapshots among (conv_id, turn, role, text) rows and renders the rest."""
    prefixes = with_prefixes(turns).checkpoint()
    return render(prefixes.join(maximal(prefixes), "conv_id", "left_semi"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """The maximal conversations of the log as training texts."""
    return format_conversations(read_table(spark, root, "conversations"))
