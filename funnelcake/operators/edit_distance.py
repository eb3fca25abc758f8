"""Link texts that few single-character edits tell apart, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def close_texts(texts: DataFrame, text: str, max_edits: int, blank: str = "*") -> DataFrame:
    """``left`` and ``right``: links that join the same groups as linking all pairs within ``max_edits`` edits.

    An edit inserts, deletes or replaces one character.  From each text come all patterns that up to ``max_edits``
    deletions and blanked characters make of it.  Two texts are within reach if and only if they share a pattern for
    which their deletions and its blanks together are no more than ``max_edits``.  Of all texts with a pattern, the one
    with the fewest deletions is within reach of every other that is within reach of any; so a link to that one is enough,
    and a pattern that very many texts share gives one link for each of them.  Texts must not hold the character
    ``blank``.  Patterns are compared by a 128-bit digest.
    """
    patterns = texts.select(F.col(text).alias("text"), F.col(text).alias("pattern")).distinct()
    for _ in range(max_edits):
        place = F.explode(F.sequence(F.lit(0), 2 * F.length("pattern"))).alias("place")
        at = (F.col("place") / 2).cast("int")
        start, rest = F.substring("pattern", F.lit(1), at), F.substring("pattern", at + 2, F.length("pattern"))
        # Even places delete a character, odd ones blank it; the last place keeps the pattern as it is.
        changed = F.when(at == F.length("pattern"), F.col("pattern")).when(
            F.col("place") % 2 == 0, F.concat(start, rest)).otherwise(F.concat(start, F.lit(blank), rest))
        patterns = patterns.select("text", "pattern", place).select("text", changed.alias("pattern"))
    blanks = F.length("pattern") - F.length(F.replace("pattern", F.lit(blank), F.lit("")))
    counted = patterns.select("text", F.unhex(F.md5("pattern")).alias("pattern"), blanks.alias("blanks"),
                              (F.length("text") - F.length("pattern")).alias("deleted")).distinct()
    nearest = counted.groupBy("pattern", "blanks").agg(F.min(F.struct("deleted", "text")).alias("nearest"),
                                                       F.count("*").alias("texts")).where("texts > 1")
    return (counted.join(nearest, ["pattern", "blanks"])
            .where((F.col("text") != F.col("nearest.text"))
                   & (F.col("deleted") + F.col("nearest.deleted") + F.col("blanks") <= max_edits))
            .select(F.col("text").alias("left"), F.col("nearest.text").alias("right")).distinct())
