"""Corpus statistics over the line table: other document keys, vocabularies and line audits.

Counts are made per file first (at most one row per file and vocabulary word), and only then
joined to the file listing or regrouped by folder, day, topic or base name, so joins and
regroupings run on the small per-file table instead of on token occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcensus.functions.text import tokens
from wordcensus.operators.counting import (
    broadcast_if_small,
    filter_vocabulary,
    rank_corpus_terms,
    rank_within,
    semi_join_vocabulary,
    sum_counts,
    term_counts,
    term_max_counts,
    tokenize,
)
from wordcensus.operators.lines import counted_lines, first_arrivals
from wordcensus.plans.line_reports import document_counts, line_table
from wordcensus.plans.sql_prelude import LINES_SQL_PRELUDE, VOCAB_SQL, tokens_sql
from wordcensus.plans.tables import read_table
from wordcensus.session import cut_lineage
from wordcensus.vocabulary import COMMON_WORDS, all_word_lists, word_list


def file_counts(spark: SparkSession, root: str, carry: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """(file_id, *carry, word, cnt) over counted lines with the default vocabulary."""
    lines = counted_lines(line_table(spark, root), carry=(*carry, "line"))
    kept = filter_vocabulary(tokenize(lines, text="line", keep=("file_id", *carry)))
    return term_counts(kept, keys=("file_id", *carry))


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_files")


def utc_date(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


_FILE_COUNTS_SQL = """, file_counts AS (
  SELECT file_id, word, count(*) AS cnt FROM kept GROUP BY file_id, word)
"""


def folder_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Default-word counts per folder; a nested folder is its own folder."""
    per_file = file_counts(spark, root, carry=())
    joined = per_file.join(_files(spark, root).select("file_id", "folder"), "file_id")
    return sum_counts(joined, keys=("folder",)).select("folder", "word", "cnt")


FOLDER_TERM_COUNTS_SQL = (
    LINES_SQL_PRELUDE
    + _FILE_COUNTS_SQL
    + """SELECT folder, word, CAST(sum(cnt) AS BIGINT) AS cnt
FROM file_counts JOIN corpus_files USING (file_id) GROUP BY folder, word"""
)


def path_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Default-word counts per full path, so same-named files in different folders stay apart."""
    return sum_counts(file_counts(spark, root, carry=("path",)), keys=("path",)).select("path", "word", "cnt")


PATH_TERM_COUNTS_SQL = (
    LINES_SQL_PRELUDE
    + """, path_tokens AS (
  SELECT path, unnest(""" + tokens_sql("line") + f""") AS word FROM lines)
SELECT path, word, count(*) AS cnt FROM path_tokens WHERE word IN ({VOCAB_SQL}) GROUP BY path, word"""
)


def base_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Base names held by files in two or more folders, with their share of all line keys."""
    files = _files(spark, root)
    names = files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_files"), F.countDistinct("folder").alias("n_folders")
    ).where(F.col("n_folders") >= 2)
    keys = line_table(spark, root).select("file_id", "byte_offset").distinct()
    per_file = keys.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_file.agg(F.sum("n").alias("all_lines"))
    lines_per_name = (
        files.select("file_id", "file_name").join(per_file, "file_id")
        .groupBy("file_name").agg(F.sum("n").alias("n_lines"))
    )
    out = names.join(lines_per_name, "file_name", "left").crossJoin(F.broadcast(total))
    return out.select(
        "file_name",
        "n_files",
        "n_folders",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        (F.coalesce(F.col("n_lines"), F.lit(0)) / F.col("all_lines")).alias("share"),
    )


BASE_NAME_COLLISIONS_SQL = """
WITH keys AS (SELECT DISTINCT file_id, byte_offset FROM file_lines),
names AS (SELECT file_name, count(*) AS n_files, count(DISTINCT folder) AS n_folders
          FROM corpus_files GROUP BY file_name HAVING count(DISTINCT folder) >= 2),
per_name AS (SELECT c.file_name, count(*) AS n_lines FROM keys k JOIN corpus_files c USING (file_id)
             GROUP BY c.file_name)
SELECT n.file_name, n.n_files, n.n_folders, CAST(coalesce(p.n_lines, 0) AS BIGINT) AS n_lines,
       coalesce(p.n_lines, 0) / (SELECT count(*) FROM keys) AS share
FROM names n LEFT JOIN per_name p USING (file_name)
"""


def _positions(spark: SparkSession, root: str, list_id: int = 1) -> DataFrame:
    lists = read_table(spark, root, "word_lists")
    return lists.where(F.col("list_id") == list_id).select("position", "word").distinct()


def dense_count_vectors(spark: SparkSession, root: str) -> DataFrame:
    """A count vector per document with one slot per entry of list 1, in list order, zeros kept."""
    positions = _positions(spark, root)
    n_slots = positions.agg(F.max("position").alias("n_slots"))
    slotted = document_counts(spark, root).join(broadcast_if_small(positions), "word")
    per_doc = slotted.groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct("position", "cnt"))).alias("m"))
    dense = F.transform(F.sequence(F.lit(1).cast("bigint"), F.col("n_slots")), lambda i: F.coalesce(F.col("m")[i], F.lit(0).cast("bigint")))
    return per_doc.crossJoin(F.broadcast(n_slots)).select(
        "doc", dense.alias("counts"), F.aggregate(dense, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n_kept")
    )


DENSE_COUNT_VECTORS_SQL = (
    LINES_SQL_PRELUDE
    + """, slots AS (SELECT DISTINCT position, word FROM word_lists WHERE list_id = 1),
docs AS (SELECT DISTINCT doc FROM counts),
grid AS (SELECT d.doc, s.position, s.word FROM docs d, slots s)
SELECT g.doc, list(coalesce(c.cnt, 0) ORDER BY g.position) AS counts, CAST(sum(coalesce(c.cnt, 0)) AS BIGINT) AS n_kept
FROM grid g LEFT JOIN counts c ON c.doc = g.doc AND c.word = g.word GROUP BY g.doc"""
)


def _document_frequencies(counts: DataFrame) -> DataFrame:
    """Per word: documents containing it, total occurrences and largest count (bounded by vocabulary)."""
    return counts.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("cnt").cast("bigint").alias("total"), F.max("cnt").alias("max_cnt")
    )


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each (doc, word) count weighted by ln(N / df): rarer words across documents weigh more."""
    counts = document_counts(spark, root)
    n = counts.select("doc").distinct().agg(F.count(F.lit(1)).alias("n"))
    idf = _document_frequencies(counts).crossJoin(F.broadcast(n)).select(
        "word", F.log(F.col("n") / F.col("n_docs")).alias("idf")
    )
    return counts.join(F.broadcast(idf), "word").select(
        "doc", "word", "cnt", "idf", (F.col("cnt") * F.col("idf")).alias("weight")
    )


TFIDF_WEIGHTS_SQL = (
    LINES_SQL_PRELUDE
    + """, df AS (SELECT word, count(*) AS n_docs FROM counts GROUP BY word),
n AS (SELECT count(DISTINCT doc) AS n FROM counts)
SELECT c.doc, c.word, c.cnt, ln(n.n / df.n_docs) AS idf, c.cnt * ln(n.n / df.n_docs) AS weight
FROM counts c JOIN df USING (word), n"""
)


def identical_bags(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose (word, count) sets are identical, grouped; only groups of two or more.

    Documents are grouped by a digest of their sorted count list. Digests and group facts are
    written before they are joined, so both join sides are plain tables and adaptive execution
    can split a digest that very many documents share.
    """
    counts = document_counts(spark, root)
    bag = F.array_sort(F.collect_list(F.struct("word", "cnt")))
    bags = cut_lineage(counts.groupBy("doc").agg(F.sha2(F.to_json(bag), 256).alias("sig")))
    groups = cut_lineage(bags.groupBy("sig").agg(
        F.count(F.lit(1)).alias("group_size"), F.min("doc").alias("group_doc")
    ).where(F.col("group_size") >= 2))
    return bags.join(groups, "sig").select("doc", "group_doc", "group_size")


IDENTICAL_BAGS_SQL = (
    LINES_SQL_PRELUDE
    + """, bags AS (SELECT doc, list((word, cnt) ORDER BY word) AS sig FROM counts GROUP BY doc),
groups AS (SELECT sig, min(doc) AS group_doc, count(*) AS group_size FROM bags GROUP BY sig HAVING count(*) >= 2)
SELECT b.doc, g.group_doc, g.group_size FROM bags b JOIN groups g USING (sig)"""
)


def daily_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Default-word totals per UTC day of the files' last modification (null day for unknown)."""
    per_file = file_counts(spark, root, carry=())
    days = _files(spark, root).select("file_id", utc_date("modified_at").alias("day"))
    return per_file.join(days, "file_id").groupBy("day", "word").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.count(F.lit(1)).alias("n_files")
    )


DAILY_TERM_COUNTS_SQL = (
    LINES_SQL_PRELUDE
    + _FILE_COUNTS_SQL
    + """SELECT CAST(timezone('UTC', c.modified_at) AS DATE) AS day, f.word, CAST(sum(f.cnt) AS BIGINT) AS cnt,
       count(*) AS n_files
FROM file_counts f JOIN corpus_files c USING (file_id) GROUP BY 1, 2"""
)


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """For all 100 default words: document count, total, largest count and document share."""
    lines = counted_lines(line_table(spark, root))
    counts = document_counts(spark, root)
    with_tokens = lines.where(F.size(tokens("line")) > 0).select("file_name").distinct()
    n = with_tokens.agg(F.count(F.lit(1)).alias("n"))
    vocab = spark.createDataFrame([(w,) for w in COMMON_WORDS], "word STRING")
    freq = vocab.join(F.broadcast(_document_frequencies(counts)), "word", "left").crossJoin(F.broadcast(n))
    return freq.select(
        "word",
        F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("max_cnt", F.lit(0)).cast("bigint").alias("max_cnt"),
        F.when(F.col("n") > 0, F.coalesce("n_docs", F.lit(0)) / F.col("n")).otherwise(F.lit(0.0)).alias("share"),
    )


DOCUMENT_FREQUENCY_SQL = (
    LINES_SQL_PRELUDE
    + f""", vocab AS (SELECT unnest([{VOCAB_SQL}]) AS word),
n AS (SELECT count(DISTINCT doc) AS n FROM tokens),
df AS (SELECT word, count(*) AS n_docs, sum(cnt) AS total, max(cnt) AS max_cnt FROM counts GROUP BY word)
SELECT v.word, CAST(coalesce(n_docs, 0) AS BIGINT) AS n_docs, CAST(coalesce(total, 0) AS BIGINT) AS total,
       CAST(coalesce(max_cnt, 0) AS BIGINT) AS max_cnt,
       CASE WHEN n.n > 0 THEN coalesce(n_docs, 0) / n.n ELSE 0.0 END AS share
FROM vocab v LEFT JOIN df USING (word), n"""
)


def max_count_holders(spark: SparkSession, root: str) -> DataFrame:
    """For each default word, every document whose count equals the word's maximum."""
    counts = document_counts(spark, root)
    maxima = term_max_counts(counts)
    holders = counts.join(F.broadcast(maxima), ["word", "cnt"])
    n = holders.groupBy("word").agg(F.count(F.lit(1)).alias("n_holders"))
    return holders.join(F.broadcast(n), "word").select("word", "doc", "cnt", "n_holders")


MAX_COUNT_HOLDERS_SQL = (
    LINES_SQL_PRELUDE
    + """, holders AS (SELECT c.word, c.doc, c.cnt FROM counts c JOIN maxima m USING (word, cnt))
SELECT word, doc, cnt, count(*) OVER (PARTITION BY word) AS n_holders FROM holders"""
)


def corpus_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each default word's total over the corpus, its share of kept tokens and its rank."""
    totals = document_counts(spark, root).groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    ranked = rank_corpus_terms(totals)
    all_kept = F.sum("cnt").over(Window.partitionBy(F.lit(1)))
    return ranked.select("word", F.col("cnt").alias("total"), (F.col("cnt") / all_kept).alias("share"), "rank")


CORPUS_WORD_TOTALS_SQL = (
    LINES_SQL_PRELUDE
    + """, totals AS (SELECT word, sum(cnt) AS total FROM counts GROUP BY word)
SELECT word, CAST(total AS BIGINT) AS total, total / sum(total) OVER () AS share,
       row_number() OVER (ORDER BY total DESC, word) AS rank FROM totals"""
)


def word_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Per unordered pair of default words: documents holding both and the summed smaller count.

    A self-join of the per-document counts on the document: each document has at most one row
    per vocabulary word, so it yields at most 4,950 pairs however large the document is, and
    the pairs are summed with a partial aggregate before the shuffle.
    """
    counts = document_counts(spark, root)
    a = counts.select("doc", F.col("word").alias("word_a"), F.col("cnt").alias("cnt_a"))
    b = counts.select("doc", F.col("word").alias("word_b"), F.col("cnt").alias("cnt_b"))
    pairs = a.join(b, "doc").where(F.col("word_a") < F.col("word_b"))
    return pairs.groupBy("word_a", "word_b").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.least("cnt_a", "cnt_b")).cast("bigint").alias("min_sum")
    )


WORD_PAIR_COOCCURRENCE_SQL = (
    LINES_SQL_PRELUDE
    + """SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_docs, CAST(sum(least(a.cnt, b.cnt)) AS BIGINT) AS min_sum
FROM counts a JOIN counts b ON a.doc = b.doc AND a.word < b.word GROUP BY 1, 2"""
)


def topic_term_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Ranked default-word counts per editor topic, pooling all labelled files of a topic."""
    per_file = file_counts(spark, root, carry=())
    topics = _files(spark, root).where(F.col("topic").isNotNull()).select("file_id", "topic")
    counts = sum_counts(per_file.join(topics, "file_id"), keys=("topic",))
    return rank_within(counts, "topic").select("topic", "word", "cnt", "rank")


TOPIC_TERM_DISTRIBUTION_SQL = (
    LINES_SQL_PRELUDE
    + _FILE_COUNTS_SQL
    + """, t AS (SELECT topic, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM file_counts JOIN corpus_files USING (file_id)
           WHERE topic IS NOT NULL GROUP BY topic, word)
SELECT topic, word, cnt, row_number() OVER (PARTITION BY topic ORDER BY cnt DESC, word) AS rank FROM t"""
)


def list_counts(spark: SparkSession, root: str, list_id: int) -> DataFrame:
    """Term counts per document against one list of the word-list table, entries as given."""
    lines = counted_lines(line_table(spark, root))
    toks = tokenize(lines, text="line", keep=("file_name",)).withColumnRenamed("file_name", "doc")
    vocab = word_list(read_table(spark, root, "word_lists"), list_id)
    return term_counts(semi_join_vocabulary(toks, vocab))


def custom_vocabulary_counts(spark: SparkSession, root: str) -> DataFrame:
    """Term counts against the hand-typed list (list 3): unusable entries match nothing."""
    return list_counts(spark, root, 3)


def custom_vocabulary_counts_sql(list_id: int) -> str:
    return (
        LINES_SQL_PRELUDE
        + f"""SELECT doc, word, count(*) AS cnt FROM tokens
WHERE word IN (SELECT word FROM word_lists WHERE list_id = {list_id} AND word IS NOT NULL) GROUP BY doc, word"""
    )


CUSTOM_VOCABULARY_COUNTS_SQL = custom_vocabulary_counts_sql(3)


def all_lists_counts(spark: SparkSession, root: str) -> DataFrame:
    """Term counts per document for every list of the word-list table at once."""
    lines = counted_lines(line_table(spark, root))
    toks = tokenize(lines, text="line", keep=("file_name",)).withColumnRenamed("file_name", "doc")
    entries = broadcast_if_small(all_word_lists(read_table(spark, root, "word_lists")))
    return term_counts(toks.join(entries, "word"), keys=("list_id", "doc")).select("list_id", "doc", "word", "cnt")


ALL_LISTS_COUNTS_SQL = (
    LINES_SQL_PRELUDE
    + """, entries AS (SELECT DISTINCT list_id, word FROM word_lists WHERE word IS NOT NULL)
SELECT e.list_id, t.doc, t.word, count(*) AS cnt FROM tokens t JOIN entries e USING (word) GROUP BY 1, 2, 3"""
)


def top_tokens(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The corpus's own ``k`` most frequent tokens (ties by token), with document counts."""
    lines = counted_lines(line_table(spark, root))
    toks = tokenize(lines, text="line", keep=("file_name",))
    per_doc = toks.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("cnt"))
    per_word = per_doc.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("total"), F.count(F.lit(1)).alias("n_docs"))
    top = per_word.orderBy(F.col("total").desc(), F.col("word")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("word"))).cast("bigint"))


def corpus_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent tokens of the corpus, computed from the data rather than fixed."""
    top = top_tokens(spark, root)
    return top.select("rank", "word", "total", "n_docs", F.col("word").isin(list(COMMON_WORDS)).alias("in_default"))


CORPUS_TOP_WORDS_SQL = (
    LINES_SQL_PRELUDE
    + f""", per_word AS (SELECT word, count(*) AS total, count(DISTINCT doc) AS n_docs FROM tokens GROUP BY word),
ranked AS (SELECT *, row_number() OVER (ORDER BY total DESC, word) AS rank FROM per_word)
SELECT rank, word, total, n_docs, word IN ({VOCAB_SQL}) AS in_default FROM ranked WHERE rank <= 100"""
)


def data_vocabulary_counts(spark: SparkSession, root: str) -> DataFrame:
    """Term counts per document with the corpus's own top-100 tokens as the vocabulary."""
    vocab = top_tokens(spark, root).select("word")
    lines = counted_lines(line_table(spark, root))
    toks = tokenize(lines, text="line", keep=("file_name",)).withColumnRenamed("file_name", "doc")
    return term_counts(toks.join(F.broadcast(vocab), "word", "left_semi"))


DATA_VOCABULARY_COUNTS_SQL = (
    LINES_SQL_PRELUDE
    + """, per_word AS (SELECT word, count(*) AS total FROM tokens GROUP BY word),
vocab AS (SELECT word FROM per_word ORDER BY total DESC, word LIMIT 100)
SELECT doc, word, count(*) AS cnt FROM tokens WHERE word IN (SELECT word FROM vocab) GROUP BY doc, word"""
)


def redelivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per file with redelivered records: rows, distinct keys, extra copies, widest arrival gap."""
    per_key = line_table(spark, root).groupBy("file_id", "byte_offset").agg(
        F.count(F.lit(1)).alias("n"),
        (F.unix_micros(F.max("arrived_at")) - F.unix_micros(F.min("arrived_at"))).alias("gap"),
    )
    per_file = per_key.groupBy("file_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.max("n").alias("_most"),
        F.max("gap").alias("_gap"),
    )
    return per_file.where(F.col("_most") >= 2).select(
        "file_id", "n_rows", "n_keys", (F.col("n_rows") - F.col("n_keys")).alias("n_extra"),
        F.floor(F.col("_gap") / F.lit(1_000_000)).cast("bigint").alias("max_gap_seconds"),
    )


REDELIVERY_AUDIT_SQL = """
WITH per_key AS (SELECT file_id, byte_offset, count(*) AS n,
                        epoch_us(max(arrived_at)) - epoch_us(min(arrived_at)) AS gap
                 FROM file_lines GROUP BY file_id, byte_offset)
SELECT file_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_keys, CAST(sum(n) - count(*) AS BIGINT) AS n_extra,
       CAST(floor(max(gap) / 1000000) AS BIGINT) AS max_gap_seconds
FROM per_key GROUP BY file_id HAVING max(n) >= 2
"""


# Byte range of a file handled by one window partition when finding each line's successor.
COVERAGE_BUCKET_BYTES = 64 * 1024 * 1024


def next_offsets(keys: DataFrame, bucket_bytes: int = COVERAGE_BUCKET_BYTES) -> DataFrame:
    """Add ``next_offset``: the file's next line offset after each line (null for the last).

    A window over a whole file would put a huge file in one task, so lines are grouped by
    (file, byte range of ``bucket_bytes``): the successor comes from the same range, or for a
    range's last line from the first offset of the file's next non-empty range, found on a
    table with one row per range.
    """
    bucketed = keys.withColumn("_bucket", F.floor(F.col("byte_offset") / F.lit(bucket_bytes)))
    in_bucket = F.lead("byte_offset").over(Window.partitionBy("file_id", "_bucket").orderBy("byte_offset"))
    firsts = bucketed.groupBy("file_id", "_bucket").agg(F.min("byte_offset").alias("_first"))
    after = F.lead("_first").over(Window.partitionBy("file_id").orderBy("_bucket"))
    following = firsts.select("file_id", "_bucket", after.alias("_next_bucket_first"))
    return (
        bucketed.withColumn("_in_bucket", in_bucket)
        .join(following, ["file_id", "_bucket"])
        .withColumn("next_offset", F.coalesce("_in_bucket", "_next_bucket_first"))
        .drop("_bucket", "_in_bucket", "_next_bucket_first")
    )


def file_line_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per listed file: ingested line keys, bytes they cover and whether the file is complete.

    Line ends are compared within byte ranges of a file and summed up per file before the file
    listing is joined, so no task holds all lines of a large file. Only a file's last line
    needs the listing: it must end where the file does.
    """
    files = _files(spark, root).select("file_id", "size_bytes")
    keys = first_arrivals(line_table(spark, root), carry=("line",)).select(
        "file_id", "byte_offset", (F.col("byte_offset") + F.octet_length("line") + 1).alias("own_end")
    )
    is_last = F.col("next_offset").isNull()
    end = F.coalesce("own_end", "next_offset")
    per_file = next_offsets(keys).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(~is_last, end - F.col("byte_offset"))).alias("_before_last"),
        F.min("byte_offset").alias("_first"),
        F.bool_and(F.when(~is_last, end == F.col("next_offset"))).alias("_joined"),
        F.max(F.struct("byte_offset", "own_end")).alias("_last"),
    )
    last_end = F.coalesce("_last.own_end", "size_bytes")
    last_bytes = F.coalesce(last_end - F.col("_last.byte_offset"), F.lit(0))
    out = files.join(per_file, "file_id", "left").withColumn("bytes_seen", F.coalesce("_before_last", F.lit(0)) + last_bytes)
    whole = F.coalesce("_joined", F.lit(True)) & (last_end == F.col("size_bytes"))
    complete = F.when(F.col("n_lines").isNull(), F.col("size_bytes") == 0).otherwise((F.col("_first") == 0) & whole)
    return out.select(
        "file_id",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("bytes_seen", F.lit(0)).cast("bigint").alias("bytes_seen"),
        "size_bytes",
        complete.alias("complete"),
    )


FILE_LINE_COVERAGE_SQL = """
WITH keys AS (
  SELECT file_id, byte_offset, line FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, byte_offset ORDER BY line IS NULL, arrived_at, line) AS rn
    FROM file_lines) WHERE rn = 1),
j AS (SELECT k.*, c.size_bytes, lead(byte_offset) OVER (PARTITION BY k.file_id ORDER BY byte_offset) AS next_offset
      FROM keys k JOIN corpus_files c USING (file_id)),
e AS (SELECT *, CASE WHEN line IS NOT NULL THEN byte_offset + strlen(line) + 1
                     ELSE coalesce(next_offset, size_bytes) END AS fin FROM j),
per_file AS (SELECT file_id, count(*) AS n_lines, sum(fin - byte_offset) AS bytes_seen, min(byte_offset) AS first_off,
                    bool_and(CASE WHEN next_offset IS NULL THEN fin = size_bytes ELSE fin = next_offset END) AS ok
             FROM e GROUP BY file_id)
SELECT c.file_id, CAST(coalesce(p.n_lines, 0) AS BIGINT) AS n_lines, CAST(coalesce(p.bytes_seen, 0) AS BIGINT) AS bytes_seen,
       c.size_bytes,
       CASE WHEN p.n_lines IS NULL THEN c.size_bytes = 0 ELSE p.first_off = 0 AND p.ok END AS complete
FROM corpus_files c LEFT JOIN per_file p USING (file_id)
"""
