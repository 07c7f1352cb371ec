"""Which quality filters do the work: every order of a set of filters, with what each step removes.

A document's failures are bits of a mask, so all that an audit needs are counts per mask. Orders of filters come from a
recursive query: a prefix of an order is extended by every filter that it lacks, for every mask, and each level states
what its step does to documents of that mask. Counts per part of the corpus join these steps on the mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from switchboard.session import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
FEW_WORDS, REPETITIVE, UPPER_CASE, SYMBOLS, COPY = "ABCDE"

STEPS_SQL = """
WITH RECURSIVE steps AS (
  SELECT mask, '' AS prefix, 0 AS applied, false AS kept, false AS removed, false AS redundant, false AS alone
  FROM {masks}
  UNION ALL
  SELECT mask, concat(prefix, substr(:letters, place + 1, 1)), applied | shiftleft(1, place),
         (mask & (applied | shiftleft(1, place))) = 0,
         (mask & applied) = 0 AND (mask & shiftleft(1, place)) != 0,
         (mask & applied) != 0 AND (mask & shiftleft(1, place)) != 0,
         mask = shiftleft(1, place)
  FROM steps LATERAL VIEW explode(sequence(0, length(:letters) - 1)) AS place
  WHERE (applied & shiftleft(1, place)) = 0
)
SELECT * FROM steps WHERE prefix != ''
"""


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions of the filters that look at one text alone. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    inner = F.btrim(text, F.lit(" \t\n\v\f\r"))
    words = F.split(inner, WORD_BREAK)
    n_words = F.when(inner == "", 0).otherwise(F.size(words))
    upper = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        FEW_WORDS: n_words < 50,
        REPETITIVE: (inner != "") & (100 * F.size(F.array_distinct(words)) < 65 * n_words),
        UPPER_CASE: 100 * upper > 5 * F.length(text),
        SYMBOLS: text.rlike(r"[#$%&*|]"),
    }


def failure_mask(failures: list[Column]) -> Column:
    """Bit i is set if condition i holds."""
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)]
    return sum(bits[1:], bits[0]).cast("int")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and failure mask (bits in the order of the letters A to E), with good and toxic ones.

    docs has doc_id, text and source, labels has doc_id, quality and toxic; other columns are ignored. Equal texts fail
    E unless their doc_id is the smallest of them; rows that repeat the smallest id pass, as do rows without an id. A
    null text is empty, a null source is the part ''. Documents without labels are neither good nor toxic; of several
    labels of one id the larger ones count.
    """
    text = F.coalesce("text", F.lit(""))
    seen = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
                       failure_mask(list(text_failures(F.col("text")).values())).alias("own"))
    seen = stored(seen)
    first = seen.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    rows = seen.join(first.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
    copied = F.col("doc_id").isNotNull() & F.col("first").isNull()
    mask = F.col("own") + F.when(copied, 1 << 4).otherwise(0)
    return rows.groupBy("part", mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def filter_interactions(counts: DataFrame, letters: str) -> DataFrame:
    """What each step of each order of the filters does in each part of a corpus.

    counts has part, mask (bit i: filter letters[i] fails), documents, good and toxic; up to six filters. Returns one
    row per part, filter_order and step with the documents kept after it, removed by it, redundant (they fail its
    filter but are gone), unique_fails (they fail no other filter), the good and toxic ones removed, and shapley: what
    the step's filter removes over all orders together. No counts: no rows.
    """
    counts = stored(counts)
    masks = counts.select("mask").distinct()
    steps = stored(counts.sparkSession.sql(STEPS_SQL, {"letters": letters}, masks=masks))

    def total(of: str, when: str) -> Column:
        return F.sum(F.when(F.col(when), F.col(of)).otherwise(0)).alias({"documents": when}.get(of, f"{of}_lost"))

    done = counts.join(steps, "mask").groupBy("part", "prefix").agg(
        total("documents", "kept"), total("documents", "removed"), total("documents", "redundant"),
        total("documents", "alone"), total("good", "removed"), total("toxic", "removed"))
    orders = steps.where(F.length("prefix") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    taken = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    taken = taken.withColumn("prefix", F.expr("left(filter_order, step)"))
    by_filter = Window.partitionBy("part", F.expr("right(prefix, 1)"))
    return done.join(taken, "prefix").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", F.col("alone").alias("unique_fails"), "good_lost",
        "toxic_lost", F.sum("removed").over(by_filter).alias("shapley"))


def document_filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How five quality filters overlap on the documents of each source, in whatever order they are applied."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return filter_interactions(failure_counts(docs, labels), FEW_WORDS + REPETITIVE + UPPER_CASE + SYMBOLS + COPY)


# The same result as DuckDB SQL over the same tables.
FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE docs AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents
), words AS (
  SELECT *, list_filter(regexp_split_to_array(text, '[\x20\x09-\x0D]+'), lambda w: w != '') AS words,
    min(doc_id) OVER (PARTITION BY text) AS first FROM docs
), fails AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, [
    len(words) < 50,
    100 * len(list_distinct(words)) < 65 * len(words),
    100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text),
    regexp_matches(text, '[#$%&*|]'),
    doc_id IS NOT NULL AND doc_id > first] AS f
  FROM words LEFT JOIN labels USING (doc_id)
), cells AS (
  SELECT part, f, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM fails GROUP BY ALL
), orders AS (
  SELECT '' AS o UNION ALL
  SELECT o || l FROM orders, (VALUES ('A'), ('B'), ('C'), ('D'), ('E')) v(l) WHERE NOT contains(o, l)
), steps AS (
  SELECT o AS filter_order, s AS step, ascii(o[s]) - 64 AS own, [ascii(x) - 64 FOR x IN string_split(o[:s - 1], '') IF x != ''] AS earlier
  FROM orders, range(1, 6) r(s) WHERE length(o) = 5
), met AS (
  SELECT *, f[own] AS fail, coalesce(list_bool_or([f[i] FOR i IN earlier]), false) AS gone,
    list_sum([x::INT FOR x IN f]) = 1 AS one
  FROM cells, steps
), summed AS (
  SELECT part, filter_order, step::INT AS step, own,
    sum(CASE WHEN NOT gone AND NOT fail THEN n ELSE 0 END)::BIGINT AS kept,
    sum(CASE WHEN NOT gone AND fail THEN n ELSE 0 END)::BIGINT AS removed,
    sum(CASE WHEN gone AND fail THEN n ELSE 0 END)::BIGINT AS redundant,
    sum(CASE WHEN fail AND one THEN n ELSE 0 END)::BIGINT AS unique_fails,
    sum(CASE WHEN NOT gone AND fail THEN good ELSE 0 END)::BIGINT AS good_lost,
    sum(CASE WHEN NOT gone AND fail THEN toxic ELSE 0 END)::BIGINT AS toxic_lost
  FROM met GROUP BY part, filter_order, step, own
)
SELECT * EXCLUDE (own), sum(removed) OVER (PARTITION BY part, own)::BIGINT AS shapley FROM summed
"""
