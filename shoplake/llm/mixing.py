"""Mix sources to target weights by drawing fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks.  The output is a
row of block slots in shards.  For each shard the number of slots of each source
is drawn from a multinomial distribution; where a source's draws in all shards
exceed its target, the excess goes to sources that fell short, so every source
ends at its target.  A source's slots then walk through a pseudorandom permutation
of its block numbers, once around before any block comes again, and blocks are
joined to slots by number.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import stored

BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 14
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SPREAD = 4096
# Each is prime and above any number of blocks of one source, so multiplying by
# it visits every block number once.
STRIDES = (2147483647, 2147483629, 2147483587, 2147483579)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` has ``source`` and ``source_size``.  Adds ``target``: ``share`` of all
    words, dealt by weight; a source stops at ``repeats`` times its size and what it
    leaves is dealt to the others by weight.  Weights repeat over the sources in
    code point order, null last.

    Sources are taken by the level (words per weight) at which they are full.  The
    first one that the remaining words do not fill sets the level of all that
    follow; levels worked out behind it are lower."""
    everything = Window.partitionBy()  # one row per source
    ranked = sizes.withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
    ranked = ranked.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")),
        "cap": F.col("source_size") * repeats})
    fills = everything.orderBy(F.col("cap") / F.col("weight"), "place")
    ranked = ranked.withColumns({
        "full_before": F.coalesce(F.sum("cap").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "weight_left": F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing)),
        "total": F.sum("source_size").over(everything) * F.lit(share)})
    level = (F.col("total") - F.col("full_before")) / F.col("weight_left")
    ranked = ranked.withColumn("level", F.max(F.when(level * F.col("weight") < F.col("cap"), level)).over(everything))
    return ranked.withColumn("target", F.least(F.col("cap").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))) \
        .select("source", "source_size", "place", "target")


def _starts(counts: DataFrame, key: str, order: str, amount: str) -> DataFrame:
    """Running start of each (key, order) group, from its small table of sums."""
    before = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("start", F.coalesce(F.sum(amount).over(before), F.lit(0)))


def _block_pieces(rows: DataFrame, block_words: int) -> DataFrame:
    """Lay each source's documents end to end in hashed order and cut them at block
    ends: ``row_key``, ``place``, ``block``, ``at`` (first word in the document) and ``words``."""
    rows = rows.filter("size > 0").withColumn("part", F.pmod("row_key", F.lit(SPREAD)).cast("int"))
    starts = _starts(rows.groupBy("place", "part").agg(F.sum("size").alias("words")), "place", "part", "words").drop("words")
    before = Window.partitionBy("place", "part").orderBy("row_key", "copy").rowsBetween(Window.unboundedPreceding, -1)
    laid = rows.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0))).join(starts, ["place", "part"]) \
        .withColumn("first", F.col("start") + F.col("inside"))
    last = F.expr(f"(first + size - 1) div {block_words}")
    cut = laid.withColumn("block", F.explode(F.sequence(F.expr(f"first div {block_words}"), last)))
    begin = F.greatest("first", F.col("block") * block_words)
    end = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * block_words)
    return cut.select("row_key", "copy", "place", "block", (begin - F.col("first")).alias("at"), (end - begin).alias("words"))


def _slots(spark: SparkSession, sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """``place`` and ``block`` of every output slot, with ``slot``."""
    quotas = sources.filter("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_words))
    quotas = quotas.withColumn("quota", F.least(F.col("blocks") * MAX_REPEATS, F.greatest(
        F.lit(1), F.round(F.col("target") / F.col("source_size") * F.col("blocks")))).cast("bigint"))
    running = Window.partitionBy().orderBy("place")
    quotas = quotas.withColumn("upto", F.sum("quota").over(running))
    total = quotas.agg(F.max("upto")).first()[0] or 0
    quotas = quotas.select("place", "blocks", "quota", (F.col("upto") - F.col("quota")).alias("after"), "upto")

    # The draws: a uniform number per slot falls into one source's share of [0, total).
    slots = spark.range(total).select(
        F.col("id").alias("slot"), F.expr(f"id div {SHARD_BLOCKS}").alias("shard"),
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(total, 1))).alias("draw"))
    bounds = quotas.agg(F.array_sort(F.collect_list(F.struct("upto", "place"))).alias("bounds"))  # one entry per source
    drawn = slots.crossJoin(F.broadcast(bounds)).select(
        "slot", "shard", F.expr("filter(bounds, b -> b.upto > draw)[0].place").alias("place"))
    drawn = stored(drawn, "drawn-slots")

    def ranked(rows: DataFrame, key: str) -> DataFrame:
        starts = _starts(rows.groupBy(key, "shard").agg(F.count("*").alias("n")), key, "shard", "n").drop("n")
        inside = F.row_number().over(Window.partitionBy(key, "shard").orderBy("slot"))
        return rows.withColumn("inside", inside).join(starts, [key, "shard"]) \
            .withColumn("turn", F.col("start") + F.col("inside") - 1).drop("inside", "start")

    turns = ranked(drawn, "place").join(quotas.select("place", "quota"), "place")
    kept = turns.filter("turn < quota").select("slot", "place", "turn")
    # Slots beyond a source's quota, in order, fill the places that others lack.
    got = drawn.groupBy("place").agg(F.count("*").alias("got"))
    short = quotas.join(got, "place", "left").withColumn("got", F.coalesce("got", F.lit(0))).filter("got < quota")
    short = short.withColumn("lack_upto", F.sum(F.col("quota") - F.col("got")).over(running)) \
        .withColumn("lack_after", F.col("lack_upto") - F.col("quota") + F.col("got"))
    lacks = short.agg(F.array_sort(F.collect_list(F.struct("lack_upto", "lack_after", "place", "got"))).alias("lacks"))
    excess = ranked(turns.filter("turn >= quota").select("slot", "shard", F.lit(0).alias("all")), "all")
    moved = excess.crossJoin(F.broadcast(lacks)).withColumn("to", F.expr("filter(lacks, x -> x.lack_upto > turn)[0]")) \
        .select("slot", F.col("to.place").alias("place"), (F.col("to.got") + F.col("turn") - F.col("to.lack_after")).alias("turn"))
    stride = F.element_at(F.array(*map(F.lit, STRIDES)), (F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(len(STRIDES))) + 1).cast("int"))
    block = F.pmod(F.pmod("turn", "blocks") * F.pmod(stride, "blocks") + F.pmod(F.xxhash64("place", F.lit(seed + 1)), "blocks"), "blocks")
    return kept.unionByName(moved).join(quotas.select("place", "blocks"), "place").select("slot", "place", block.alias("block"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Give repeated rows a number of their own, so that each is counted once."""
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "source", "text").alias("row_key"))
    same = rows.groupBy("row_key", "doc_id", "source", "size").agg(F.count("*").alias("copies"))
    return same.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copies")


def draw_mix(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Returns the documents with ``row_key``, ``copy``, ``doc_id``, ``size`` and their
    source's ``source_size`` and ``target``; and the pieces of documents that each
    output slot holds: ``slot``, ``row_key``, ``copy``, ``at`` and ``words``.

    Sources are told apart by name; null is a source too.  Documents without words
    have no pieces.  The same rows give the same mix, in any order."""
    rows = stored(_keyed(docs), "mix-documents")
    sources = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-sources")
    rows = rows.join(F.broadcast(sources) if sources.count() <= 100_000 else sources,
                     rows.source.eqNullSafe(sources.source)).drop("source")
    pieces = _block_pieces(rows, block_words)
    slots = _slots(docs.sparkSession, sources, block_words, seed)
    return rows, slots.join(pieces, ["place", "block"]).select("slot", "row_key", "copy", "at", "words")


def mix_report(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` (of its source) and ``taken``, the
    words that the mix takes from the document, repeats counted."""
    rows, pieces = draw_mix(docs, block_words)
    taken = pieces.groupBy("row_key", "copy").agg(F.sum("words").alias("taken"))
    return rows.join(taken, ["row_key", "copy"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def _numbered(docs: DataFrame, keyed: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), ``row_key`` and ``copy`` as in ``keyed``.  Only rows
    that repeat are grouped, so other texts are not moved.  The keys that repeat are
    stored first: Spark then sees how few they are and sends them to the texts."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "source", "text").alias("row_key"))
    repeated = stored(keyed.filter("copy = 2").select("row_key"), "mix-repeated")
    same = rows.join(repeated, "row_key", "left_semi").groupBy("row_key", F.xxhash64("row").alias("whole")).agg(
        F.first("row").alias("row"), F.count("*").alias("copies"))
    upto = F.sum("copies").over(Window.partitionBy("row_key").orderBy("whole"))
    many = same.withColumn("upto", upto).select("row", "row_key", F.explode(F.sequence(
        (F.col("upto") - F.col("copies") + 1).cast("int"), F.col("upto").cast("int"))).alias("copy"))
    return rows.join(repeated, "row_key", "left_anti").withColumn("copy", F.lit(1)).unionByName(many)


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` as the mix takes them: each row's ``text`` becomes the words taken from
    it, in text order with the white space between them; words taken twice are there
    twice, the second time after all of the first.  ``n_chars``, if there, follows the new
    text.  Documents of which nothing is taken are left out."""
    rows, pieces = draw_mix(docs, block_words)
    again = Window.partitionBy("row_key", "copy", "at").orderBy("slot")
    runs = pieces.withColumn("time", F.row_number().over(again)).groupBy("row_key", "copy").agg(
        F.array_sort(F.collect_list(F.struct("time", "at", "words"))).alias("runs"))  # bounded by the document's length
    # Texts are split only once they are beside their runs: lists of words take several times a text's room.
    words = F.regexp_extract_all("row.text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    taken = _numbered(docs, rows).join(runs, ["row_key", "copy"]).select("row", "runs", words.alias("words"))

    def cut(run):
        piece = F.array_join(F.slice("words", (run["at"] + 1).cast("int"), run["words"].cast("int")), "")
        return F.when(piece.rlike(r"[\x20\x09-\x0D]$"), piece).otherwise(F.concat(piece, F.lit(" ")))

    taken = taken.select("row", F.rtrim(F.array_join(F.transform("runs", cut), "")).alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return taken.select(row.alias("row")).select("row.*")
