"""Fill-in-middle examples: a text's middle moves to its end, behind marks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A line with its line break. Possessive, so that a match never goes back into a line.
LINE = r"(?:[^\n]*+\n|[^\n]++)"
_MARK = "|".join((PREFIX, SUFFIX, MIDDLE))


def _draws(key: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Cut every text at two random line ends and put the part between them last.

    Takes doc_id and text; other columns are ignored. Returns doc_id, n (lines), form,
    prefix_chars, middle_chars (code points), output and restored, the text rebuilt from
    output and form. Forms: `psm`, prefix, suffix, middle, each behind its mark; `spm`,
    suffix, prefix, middle; `plain`, the text as it is. `percent` of the texts are cut,
    and `suffix_first` percent of those become spm.

    The draws depend on seed and doc_id, so a rerun gives the same output and repeated rows
    give equal rows; a null doc_id draws as an empty one. A null text is empty. An empty
    text and one that contains a mark stay plain, with null lengths. Prefix, middle or
    suffix may be empty.
    """
    first, second, cut, order = _draws(F.col("doc_id"), seed)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.regexp_count("text", F.lit(LINE)).cast("long").alias("n"))
    plain = (F.col("text") == "") | F.col("text").rlike(_MARK) | (cut % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    ends = [draw % (F.col("n") + 1) for draw in (first, second)]
    rows = rows.select("*", form.alias("form"), F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
    # The counts stand in the row's own pattern, so one match yields all three parts.
    units = [F.concat(F.lit(f"({LINE}{{"), count.cast("string"), F.lit("}+)")) for count in (F.col("a"), F.col("b") - F.col("a"))]
    pattern = F.concat(F.lit(r"(?s)\A"), *units, F.lit(r"(.*+)\z"))
    moved = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, moved))
    rows = rows.select("doc_id", "n", "form", output.alias("output"))
    parts = F.when(F.col("form") != "plain", F.split("output", _MARK, -1))
    rows = rows.select("*", parts.alias("parts"))
    prefix = F.when(F.col("form") == "psm", F.col("parts")[1]).otherwise(F.col("parts")[2])
    suffix = F.when(F.col("form") == "psm", F.col("parts")[2]).otherwise(F.col("parts")[1])
    middle = F.col("parts")[3]
    return rows.select(
        "doc_id",
        "n",
        "form",
        F.char_length(prefix).cast("long").alias("prefix_chars"),
        F.char_length(middle).cast("long").alias("middle_chars"),
        "output",
        F.coalesce(F.concat(prefix, middle, suffix), F.col("output")).alias("restored"),
    )
