"""Mix sources into shards by target weights, in blocks of a fixed number of words.

Each source's texts are laid end to end and cut into blocks. The mix has a number of slots
for each source that follows its target. Slots fall into output shards at random, so a
shard's counts by source are a multinomial draw, given each source's total. A slot's number
goes through a pseudorandom permutation of the source's block numbers, a fresh one each time
the source is used up, and the block with that number is joined in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import read, store, whole_key

#: Weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
#: No source is used more often than this.
MOST_PASSES = 3
BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
#: Texts of a source that are laid out together, and slots that are made from one row.
STRETCH = 1_000

_SPACE = "[\\x20\\x09-\\x0D]"
_WORD = "[^\\x20\\x09-\\x0D]+"
#: Primes above any block number: multiplying by one permutes the numbers below a count.
_PRIMES = (1099511627791, 1099511627803, 1099511627831, 1099511628211)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for an empty or missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Each source's ``target``: its share by weight of all words, at most ``most_passes`` times its own.

    ``sizes`` has one row for each ``source`` with its ``source_size``. Sources take the
    weights in turn in order of code point, the missing source last. What a capped source
    leaves is shared among the others by weight, until none is above its cap. Sources are
    capped in the order in which a rising common rate meets their caps, so the rate that
    uses up all words follows from running sums.
    """
    named = Window.orderBy(F.col("source").isNull(), F.col("source"))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    caps = sizes.withColumn("weight", turn.cast("double")).withColumn("cap", F.col("source_size") * most_passes)
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    rest = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    rates = caps.withColumn("rate", left / F.sum("weight").over(rest))
    free = F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate"))
    rate = rates.withColumn("final_rate", F.max(free).over(everything))
    target = F.least(F.col("cap").cast("double"), F.coalesce(F.col("final_rate") * F.col("weight"), F.col("cap")))
    return rate.select("source", "source_size", target.alias("target"))


def _laid_out(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``check`` of the text, and ``place``: its source's words before it.

    The running sum has two levels, so that many tasks lay out a large source: over
    stretches of it, and within each. Texts come in order of a hash. Texts without words
    have no place.
    """
    rows = store(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("check")),
        "sizes",
    )
    stretches = rows.count() // STRETCH + 1
    rows = rows.withColumn("turn", F.xxhash64("doc_id", "check")).withColumn("stretch", F.pmod("turn", F.lit(stretches)))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    starts = starts.select(
        F.col("source").alias("of"), F.col("stretch").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")
    )
    above = Window.partitionBy("source", "stretch").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(above), F.lit(0)))
    rows = rows.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at")))
    place = F.when(F.col("size") > 0, F.col("start") + F.col("inside"))
    return store(rows.select("doc_id", "source", "size", "check", place.alias("place")), "layout")


def _permuted(number: Column, count: Column, *seed: Column) -> Column:
    """A number below ``count`` for each number below it, none twice, in an order set by ``seed``."""
    chosen = F.element_at(F.array(*map(F.lit, _PRIMES)), (F.pmod(F.xxhash64(*seed), F.lit(len(_PRIMES))) + 1).cast("int"))
    product = number.cast("decimal(18,0)") * F.pmod(chosen, count).cast("decimal(18,0)")
    return F.pmod(product + F.pmod(F.xxhash64(F.lit(1), *seed), count), count.cast("decimal(18,0)")).cast("bigint")


def draw_slots(targets: DataFrame, seed: int = 0) -> DataFrame:
    """``source``, ``slot``, ``shard``, ``pass`` and ``block`` for every slot of the mix.

    ``targets`` comes from ``source_targets``. The slots of a source are its target in blocks,
    rounded, so no source gives more than its cap.
    """
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = F.round(F.col("target") * blocks / F.col("source_size")).cast("bigint")
    counted = targets.where("source_size > 0").select("source", blocks.alias("blocks"), slots.alias("slots")).where("slots > 0")
    shards = F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_BLOCKS)
    runs = counted.withColumn("shards", shards).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1, F.lit(STRETCH).cast("bigint"))).alias("first")
    )
    each = runs.repartition("source", "first").select(
        "source", "blocks", "shards",
        F.explode(F.sequence("first", F.least(F.col("first") + STRETCH, "slots") - 1)).alias("slot"),
    )
    turn = F.floor(F.col("slot") / F.col("blocks"))
    return each.select(
        "source", "slot",
        F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), "shards").alias("shard"),
        turn.alias("pass"),
        _permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source"), turn).alias("block"),
    )


def _pieces(documents: DataFrame, layout: DataFrame) -> DataFrame:
    """Every text cut where its source's blocks end: ``of``, ``lacks_source``, ``piece_block`` and ``piece``.

    A piece has the words ``first`` up to before ``end`` of a text, with the white space after them.
    """
    texts = documents.select(whole_key(doc_id=F.col("doc_id"), check=F.xxhash64("text")).alias("key"), "text")
    texts = texts.dropDuplicates(["key"])  # repeated rows have places, and so pieces, of their own
    found = layout.where("size > 0").withColumn("key", whole_key(doc_id=F.col("doc_id"), check=F.col("check"))).join(texts, "key")
    words = F.regexp_extract_all("text", F.lit(f"(?:^{_SPACE}+)?{_WORD}{_SPACE}*"), 0)
    blocks = F.sequence(F.floor(F.col("place") / BLOCK_WORDS), F.floor((F.col("place") + F.col("size") - 1) / BLOCK_WORDS))

    def cut(all_words: Column) -> Column:
        def piece(block: Column) -> Column:
            first = F.greatest(F.lit(0), block * BLOCK_WORDS - F.col("place"))
            end = F.least(F.col("size"), (block + 1) * BLOCK_WORDS - F.col("place"))
            text = F.array_join(F.slice(all_words, first.cast("int") + 1, (end - first).cast("int")), "")
            own = [F.col(name) for name in ("place", "doc_id", "check", "size")]
            return F.struct(block.alias("block"), F.struct(*own, first.alias("first"), end.alias("end"), text.alias("text")).alias("piece"))

        return F.transform(blocks, piece)

    # As the variable of an outer function, the words of a text are found once and not for each block.
    each = found.select("source", F.explode(F.flatten(F.transform(F.array(words), cut))).alias("cut"))
    return each.select(*_source_key("of"), F.col("cut.block").alias("piece_block"), "cut.piece")


def _source_key(name: str) -> tuple[Column, Column]:
    """The source without NULLs, so that blocks are joined where they were put together."""
    return F.coalesce("source", F.lit("")).alias(name), F.col("source").isNull().alias(f"{name}_missing")


def _filled_slots(documents: DataFrame, layout: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    keys = ["of", "of_missing", "piece_block"]
    blocks = _pieces(documents, layout).groupBy(*keys).agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    slots = draw_slots(targets, seed).select("*", *_source_key("of"), F.col("block").alias("piece_block"))
    # Slots come from one small row a source, so their estimated size would have them broadcast.
    return slots.hint("merge").join(blocks, keys).drop(*keys)


def _planned(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    layout = _laid_out(documents)
    sizes = layout.groupBy("source").agg(F.sum("size").alias("source_size"))
    return layout, store(source_targets(sizes), "targets")


def mixed_blocks(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: a row for each slot, with the block of text that fills it.

    Columns: ``shard``, the output shard; ``source`` and ``slot``, which name the row; ``pass``
    over the source; ``block`` of it; ``text``, ``BLOCK_WORDS`` words but for a source's last
    block; and ``pieces``, the parts of documents in it, in order. Texts that don't end in white
    space are followed by a line break.
    """
    blocks = _filled_slots(documents, *_planned(documents), seed)
    ended = F.transform("pieces", lambda p: F.when(p["text"].rlike(f"{_SPACE}$") | (p["end"] < p["size"]), p["text"]).otherwise(F.concat(p["text"], F.lit("\n"))))
    return blocks.select("shard", "source", "slot", "pass", "block", F.array_join(ended, "").alias("text"), "pieces")


def words_taken(documents: DataFrame, seed: int = 0) -> DataFrame:
    """How much of each row of ``documents`` the mix takes.

    Columns: ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, and
    ``taken``, words with repeats. Missing and empty texts have size 0 and nothing is taken
    of them; a missing source is a source of its own; repeated rows count as rows of their
    own; an empty table gives no rows. Reads ``doc_id``, ``source`` and ``text``.
    """
    layout, targets = _planned(documents)
    pieces = _filled_slots(documents, layout, targets, seed).select(F.col("source").alias("of"), F.explode("pieces").alias("piece"))
    taken = pieces.groupBy("of", F.col("piece.place").alias("at")).agg(F.sum(F.col("piece.end") - F.col("piece.first")).alias("taken"))
    targets = targets.withColumnRenamed("source", "from")
    return (
        layout.join(taken, F.col("source").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")), "left")
        .join(targets, F.col("source").eqNullSafe(F.col("from")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
    )


def mix(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed blocks as documents: rows like those of ``documents``, with the words that were taken as ``text``.

    A text has a row for each pass over its source that takes any of it. Where a pass takes
    all its words the text is unchanged; otherwise it has the blocks taken, in order.
    """
    pieces = mixed_blocks(documents, seed).select("source", "pass", F.explode("pieces").alias("piece")).select("source", "pass", "piece.*")
    parts = F.sort_array(F.collect_list(F.struct("first", "text")))  # at most one for each block of the text
    keyed = pieces.select(whole_key(doc_id=F.col("doc_id"), check=F.col("check")).alias("key"), "source", "place", "pass", "first", "text")
    # Dealt out by text, the parts are where both the grouping and the join need them.
    taken = keyed.repartition("key").groupBy("key", "source", "place", "pass").agg(F.array_join(parts["text"], "").alias("taken_text"))
    others = F.struct(*[F.col(name) for name in documents.columns if name != "text"]).alias("row")
    rows = documents.select(others, whole_key(doc_id=F.col("doc_id"), check=F.xxhash64("text")).alias("key")).dropDuplicates(["key"])
    found = rows.join(taken.select("key", "taken_text"), "key")
    return found.select(*[F.col("taken_text").alias("text") if name == "text" else F.col("row")[name].alias(name) for name in documents.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix by the standard weights takes."""
    return words_taken(read(spark, data_dir, "documents"))
