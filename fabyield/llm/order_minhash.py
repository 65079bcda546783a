"""Document fingerprints that keep the order of words, so that their likeness follows the edit distance."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabyield.llm.tables import read_table
from fabyield.session import checkpoint

# A fingerprint has up to 2**BIN_BITS tuples, of two word pairs each.
BIN_BITS = 6
# Numbers hold a hash in the upper bits and a position in the text in these lower ones.
POSITION_BITS = 28
# Powers of two, for counting how often a word pair occurred before.
STRIDES = [1 << i for i in reversed(range(POSITION_BITS))]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _hash(number: Column) -> Column:
    return F.shiftright(number, POSITION_BITS)


def _packed(digest: Column, position: Column) -> Column:
    return F.shiftleft(F.shiftright(digest, POSITION_BITS), POSITION_BITS).bitwiseOR(position.cast("long"))


def fingerprint(text: Column) -> Column:
    """The Order MinHash of a text, as an array of tuple hashes.

    The k-mers are pairs of neighbouring words, split at spaces; the last word
    also counts alone. A k-mer is hashed with the number of times it occurred before, so
    repeats differ. The hashes fall into bins by their upper bits. Each bin keeps its two smallest k-mers, puts
    them back in text order and hashes them together. A bin with one k-mer hashes that, and an empty
    one gives nothing. One hash for each k-mer and bins stand in for as many
    hash functions as there are bins.
    """
    words = F.split(text, " ")
    pairs = _let(words, lambda w: F.transform(w, lambda x, i: _packed(F.xxhash64(x, F.get(w, i + 1)), i)))

    def numbered(pairs: Column) -> Column:
        # Equal pairs are neighbours in text order, so those before a pair are counted by halving strides.
        def same(x: Column, i: Column) -> Column:
            return F.coalesce((i >= 0) & (_hash(F.get(pairs, i)) == _hash(x)), F.lit(False))

        def earlier(x: Column, i: Column) -> Column:
            count = F.aggregate(
                F.array(*map(F.lit, STRIDES)), F.lit(0), lambda n, s: F.when(same(x, i - n - s), n + s).otherwise(n)
            )
            return F.when(~same(x, i - 1), F.lit(0)).when(~same(x, i - 2), F.lit(1)).otherwise(count)

        position = F.lit((1 << POSITION_BITS) - 1)
        return F.transform(pairs, lambda x, i: _packed(F.xxhash64(_hash(x), earlier(x, i)), x.bitwiseAND(position)))

    def bin_of(x: Column) -> Column:
        return F.shiftright(x, 64 - BIN_BITS)

    def smallest(kmers: Column) -> Column:
        return F.filter(kmers, lambda x, i: (i < 2) | (bin_of(F.get(kmers, F.greatest(i - 2, F.lit(0)))) != bin_of(x)))

    def tuples(kept: Column) -> Column:
        position = F.lit((1 << POSITION_BITS) - 1)

        def joined(x: Column, i: Column) -> Column:
            other = F.get(kept, i + 1)
            in_order = x.bitwiseAND(position) < other.bitwiseAND(position)
            return (
                F.when((i > 0) & (bin_of(F.get(kept, F.greatest(i - 1, F.lit(0)))) == bin_of(x)), F.lit(None))
                .when(F.coalesce(bin_of(other) != bin_of(x), F.lit(True)), F.xxhash64(_hash(x)))
                .when(in_order, F.xxhash64(_hash(x), _hash(other)))
                .otherwise(F.xxhash64(_hash(other), _hash(x)))
            )

        return F.array_compact(F.transform(kept, joined))

    kmers = F.sort_array(_let(F.sort_array(pairs), numbered))
    return _let(_let(kmers, smallest), tuples)


def likeness(a: Column, b: Column) -> Column:
    """The share of tuples that two fingerprints have in common, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def in_id_order(docs: DataFrame) -> DataFrame:
    """``(doc_id, before_id, before_chars)``: for each id the one before it, and the length of that text; the first follows the last.

    Ids are sorted by ranges, and only each range's last one is passed on to the next range.
    """
    sizes = docs.groupBy("doc_id").agg(F.max(F.char_length("text")).alias("chars"))
    ranges = checkpoint(
        sizes.repartitionByRange("doc_id").select(F.spark_partition_id().alias("range"), "doc_id", "chars"), "id-ranges"
    )
    this = F.struct("doc_id", "chars")
    lasts = ranges.groupBy("range").agg(F.max(this).alias("last"))
    by_range = Window.orderBy("range")
    whole = by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lasts = lasts.select("range", F.coalesce(F.lag("last").over(by_range), F.last("last").over(whole)).alias("last"))
    before = F.coalesce(F.lag(this).over(Window.partitionBy("range").orderBy("doc_id")), F.col("last"))
    return ranges.join(lasts, "range").withColumn("before", before).select(
        "doc_id", F.col("before.doc_id").alias("before_id"), F.col("before.chars").alias("before_chars")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, with their likeness.

    Returns ``doc_id, n_chars, edited_sha256, tuples, edited_tuples, near_edited, near_next``.
    The edited text has its last quarter replaced by the beginning of the document with the next id, and the last
    document's next one is the first. ``near_next`` is the likeness to that document itself. A null
    text counts as empty. Where an id has several rows, the next text is the smallest of them.
    Rows without an id have no next document: their last quarter is cut, and ``near_next`` is 0. Other columns aren't read.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = texts.where("doc_id IS NOT NULL")
    order = checkpoint(in_id_order(named), "id-order")
    # Each document sends the one before it as much of its beginning as that one replaces.
    sent = (
        named.join(order, "doc_id")
        .select(F.col("before_id").alias("doc_id"), F.left("text", F.floor(F.col("before_chars") / 4).cast("int")).alias("next"))
        .groupBy("doc_id")
        .agg(F.min("next").alias("next"))
    )
    both = named.join(sent, "doc_id").unionByName(texts.where("doc_id IS NULL").withColumn("next", F.lit("")))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    marked = (
        both.withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - quarter), F.left("next", quarter)))
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint(F.col("text")).alias("tuples"), fingerprint(F.col("edited")).alias("edited_tuples"),
        )
    )
    marked = checkpoint(marked, "fingerprints")
    following = (
        marked.join(order, "doc_id").groupBy(F.col("before_id").alias("doc_id")).agg(F.min("tuples").alias("next_tuples"))
    )
    return marked.join(following, "doc_id", "left").select(
        *marked.columns,
        likeness(F.col("tuples"), F.col("edited_tuples")).alias("near_edited"),
        F.coalesce(likeness(F.col("tuples"), F.col("next_tuples")), F.lit(0.0)).alias("near_next"),
    )


def as_text(tuples: Column) -> Column:
    """A fingerprint as a string, sixteen hexadecimal digits for each tuple."""
    return F.array_join(F.transform(tuples, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document beside that of an edited copy and the next document."""
    found = compare_with_edits(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("tuples")).alias("fingerprint"),
        as_text(F.col("edited_tuples")).alias("edited_fingerprint"), "near_edited", "near_next",
    )
