"""Quality rules: per-document word measures and lines repeated across a host's documents.

Everything runs as DataFrame functions. One pass over the texts leaves a narrow
table of measures and line hashes; the counts across documents, the join back
and the verdict work on that table alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorline.llm.common import join_counted, staged, text_key
from sensorline.session import table_path

SPACE = r"[ \t-\r]+"  # code points 0x20 and 0x09 to 0x0D
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_LINE_DOCUMENTS = 20
MIN_LEFT_PERCENT = 30


def plain_lines(text: Column) -> Column:
    """The lines of text in lower case, each number as 0 and all else between words as one space."""
    words = F.regexp_replace(F.regexp_replace(F.lower(text), r"\p{N}+", "0"), r"[^\p{L}\p{N}\n]+", " ")
    return F.transform(F.split(words, "\n"), F.trim)


def _window_hash(hashes: Column, start: Column) -> Column:
    return F.xxhash64(*[F.get(hashes, start + k) for k in range(WINDOW)])


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """row_id, doc_id, text_key, host, the word measures, the lines' hashes and a key of them all for each row of docs."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", text.alias("text"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        F.transform(F.filter(plain_lines(text), lambda line: line != ""), lambda line: F.struct(
            F.xxhash64(line).alias("line"), F.char_length(line).alias("chars"))).alias("lines_found"),
    )
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    rows = rows.withColumn("windows", F.when(
        F.size("hashes") >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size("hashes") - WINDOW), lambda i: _window_hash(F.col("hashes"), i))))
    # Only texts with a repeated window are sorted: equal windows then lie side by side.
    rows = rows.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    rows = rows.withColumn("repeated", F.sort_array(F.transform(
        F.filter("sorted", lambda w, i: (w["hash"] == F.get("sorted", i - 1)["hash"]) | (w["hash"] == F.get("sorted", i + 1)["hash"])),
        lambda w: w["at"])))
    covered = F.aggregate(  # each repeated window adds the words up to the next one, at most a whole window
        "repeated", F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda got, at: F.struct(at.alias("last"), (got["n"] + F.least(F.lit(WINDOW), at - got["last"])).alias("n")),
        lambda got: got["n"])
    return rows.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", F.xxhash64("text").alias("text_key"), "host",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.xxhash64("lines_found.line").alias("lines_key"), F.col("lines_found").alias("lines"),
    )


def frequent_lines(lines: DataFrame, max_line_documents: int) -> DataFrame:
    """(host, line, first_text, holders) of the lines that more than max_line_documents different texts of a host hold.

    first_text is the lines_key of the text with the smallest doc_id, holders the number of rows.
    """
    texts = lines.groupBy("host", "line", "lines_key").agg(F.count("*").alias("rows"), F.min("doc_id").alias("doc_id"))
    return texts.groupBy("host", "line").agg(
        F.count("*").alias("texts"), F.min(F.struct("doc_id", "lines_key"))["lines_key"].alias("first_text"), F.sum("rows").alias("holders"),
    ).filter(F.col("texts") > max_line_documents).drop("texts")


def quality_verdicts(docs: DataFrame, host: str = "source", max_line_documents: int = MAX_LINE_DOCUMENTS,
                     min_left_percent: int = MIN_LEFT_PERCENT) -> DataFrame:
    """One row per row of docs: its measures, line_chars, removed_chars, removed_lines (hashes), base_failed and kept.

    docs needs doc_id, text and the host column. A normalised line that more than
    max_line_documents documents of one host hold is removed, and a document
    with less than min_left_percent of its line characters left is rejected.
    Texts with equal normalised lines count once for a line. The first document that holds a line keeps
    it, so the passages that documents share stay in one of them. base_failed marks texts
    under 20 words and texts with over 30 % of their words in repeated windows.
    A null text counts as empty and fails; null hosts form one host; repeated
    rows each get their row.
    """
    rows = staged(measured(docs, host), "text-measures")
    lines = rows.select("row_id", "doc_id", "host", "lines_key", F.explode("lines").alias("l")) \
        .select("row_id", "doc_id", "host", "lines_key", "l.line", "l.chars")
    frequent = staged(frequent_lines(lines, max_line_documents), "frequent-lines")
    removed = join_counted(lines, frequent, ["host", "line"], "holders").filter(F.col("lines_key") != F.col("first_text")) \
        .groupBy("row_id").agg(F.sum("chars").alias("removed_chars"), F.collect_set("line").alias("removed_lines"))
    line_chars = F.aggregate("lines", F.lit(0).cast("bigint"), lambda n, line: n + line["chars"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("line_chars") - F.col("removed_chars")
    return (
        rows.withColumn("line_chars", line_chars).drop("lines", "lines_key")
        .join(removed, "row_id", "left").drop("row_id").fillna(0, ["removed_chars"])
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (100 * left >= min_left_percent * F.col("line_chars")))
    )


def without_lines(text: Column, hashes: Column) -> Column:
    """text without the lines whose normalised form has one of the hashes."""
    left = F.zip_with(F.split(text, "\n"), plain_lines(text), lambda line, plain: F.when(
        ~F.array_contains(hashes, F.xxhash64(plain)), line))
    return F.array_join(left, "\n")  # leaves out nulls


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that the quality rules keep, all columns, each text without its host's frequent lines.

    n_chars, if docs has it, follows the text where lines were removed.
    """
    good = quality_verdicts(docs, host).filter("kept").select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("host").alias("__host"),
        F.col("removed_lines").alias("__lines")).dropDuplicates(["__id", "__key", "__host"])
    rows = docs.join(
        good,
        (text_key(docs["text"]) == F.col("__key")) & docs["doc_id"].eqNullSafe(F.col("__id"))
        & (F.coalesce(docs[host].cast("string"), F.lit("")) == F.col("__host")))
    changed = F.col("__lines").isNotNull()
    rows = rows.withColumn("text", F.when(changed, without_lines(F.col("text"), F.col("__lines"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return rows.select(docs.columns)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's word measures and whether the quality rules keep it."""
    return quality_verdicts(spark.read.parquet(table_path(base_dir, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "line_chars", "removed_chars")
