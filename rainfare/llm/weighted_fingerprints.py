"""Document fingerprints by consistent weighted sampling.

A text is a set of words, each weighing as much as the text holds it. For every sample, a word
draws two gamma values and a uniform one from its hash alone; together with the word's weight
they give a rank, and the word of the lowest rank is the sample, with the step its weight fell
in. Two texts agree in a sample with a probability equal to the generalised Jaccard similarity
of their word counts (shared weight over joint weight), so the share of equal samples estimates
it, with a standard error of at most 1 / (2 * sqrt(samples)).

All work is done by built-in column functions. Words are counted where their text lies; a long
text or a frequent word is never gathered from several places.

Defined results: words are parted by blanks and compared in lower case; NULL, empty and blank
texts all hold the one empty word and so share a fingerprint. Rows with a NULL id are left out;
rows that repeat an id count as one document, with the greatest of their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.llm.tables import saved

SAMPLES = 64
#: Hexadecimal digits that name one sample within a fingerprint.
DIGITS = 8
BLANKS = " \t\n\x0b\f\r"


def uniform(code: Column, shift: int, bits: int) -> Column:
    """A number strictly between 0 and 1 from some bits of a hash."""
    picked = F.shiftrightunsigned(code, shift).bitwiseAND(F.lit((1 << bits) - 1))
    return (picked.cast("double") + 0.5) * F.lit(2.0**-bits)


def ranked_word(number: int) -> Column:
    """Rank (upper 32 bits) and part of the hash of a word with ``code`` and ``log_weight``.

    The least of these values over a text's words is the text's sample of this number. A word that
    occurs once always lies in step 0; leaving its step out saves most of the work, as most words do.
    """
    first, second = F.xxhash64("code", F.lit(2 * number)), F.xxhash64("code", F.lit(2 * number + 1))
    width = -F.log(uniform(first, 0, 21) * uniform(first, 21, 21))
    offset = uniform(first, 42, 22)
    height = F.log(-F.log(uniform(second, 0, 32) * uniform(second, 32, 32)))
    step = F.floor(F.col("log_weight") / width + offset)
    reach = F.when(F.col("log_weight") == 0, width * (1 - offset)).otherwise(width * (1 - offset + step))
    return F.shiftleft(F.floor((height - reach) * 2**24), 32).bitwiseOR(F.col("code").bitwiseAND(F.lit(0xFFFFFFFF)))


def paired_fingerprints(words: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """``fingerprint`` and ``edited_fingerprint`` (binary) per ``id``.

    ``words`` has one row per word, ``changed`` for those of the edited text. Most words weigh the
    same in both texts, so that their ranks are worked out once for both.
    """
    weights = words.groupBy("id", F.xxhash64("word").alias("code")).agg(
        F.count_if(~F.col("changed")).alias("before"), F.count_if("changed").alias("after")
    )

    def use(name: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.struct(F.lit(name).alias("used_in"), F.log(n).alias("log_weight")))

    uses = F.when(F.col("before") == F.col("after"), F.array(use("both", "before"))).otherwise(
        F.array(use("before", "before"), use("after", "after"))
    )
    ranked = weights.select("id", "code", F.explode(uses).alias("use")).where("use is not null").select("id", "code", "use.*")
    least = ranked.groupBy("id", "used_in").agg(*[F.min(ranked_word(n)).alias(f"sample_{n}") for n in range(samples)])
    texts = least.groupBy("id").agg(
        *[
            F.min(F.when(F.col("used_in") != other, F.col(f"sample_{n}"))).alias(f"{text}_{n}")
            for text, other in (("before", "after"), ("after", "before"))
            for n in range(samples)
        ]
    )

    def joined(text: str) -> Column:
        digits = [F.lpad(F.hex(F.xxhash64(f"{text}_{n}")), 2 * DIGITS, "0").substr(1, DIGITS) for n in range(samples)]
        return F.unhex(F.concat(*digits))

    return texts.select("id", joined("before").alias("fingerprint"), joined("after").alias("edited_fingerprint"))


def words_of(text: Column) -> Column:
    """The lower-case words of a text; a text without words holds one empty word."""
    return F.split(F.btrim(F.lower(text), F.lit(BLANKS)), r"[ \t\n\x0B\f\r]+")


def likeness(a: str, b: str, samples: int = SAMPLES) -> Column:
    """Share of equal samples of two fingerprint columns."""
    width = DIGITS // 2
    equal = F.filter(
        F.sequence(F.lit(0), F.lit(samples - 1)),
        lambda n: F.substring(a, n * width + 1, width) == F.substring(b, n * width + 1, width),
    )
    return F.size(equal) / F.lit(float(samples))


def successors(ids: DataFrame) -> DataFrame:
    """``ids`` (unique ``id``) with ``next_id``, the next greater id; the first follows the last.

    Ids are sorted in ranges; only the first id of each range is compared across them.
    """
    ranged = saved(ids.repartitionByRange("id").withColumn("range", F.spark_partition_id()), "ordered-ids")
    firsts = ranged.groupBy("range").agg(F.min("id").alias("first"))
    following = firsts.select("range", F.lead("first").over(Window.orderBy("range")).alias("beyond"))
    start = ranged.agg(F.min("id").alias("start"))
    inside = F.lead("id").over(Window.partitionBy("range").orderBy("id"))
    return (
        ranged.withColumn("inside", inside)
        .join(F.broadcast(following), "range")
        .withColumn("next_id", F.coalesce("inside", "beyond", start.scalar()))
        .drop("range", "inside", "beyond")
    )


def compare_with_edits(
    docs: DataFrame, samples: int = SAMPLES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Fingerprints of each text and of an edited text, and how alike they are.

    The edited text has its last quarter replaced by as many characters from the start of the
    next document. ``near_edited`` and ``near_next`` compare the text's fingerprint with those
    of the edited text and of the next document.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    ).where("id is not null")
    if not texts.groupBy("id").count().where("count > 1").isEmpty():
        texts = texts.groupBy("id").agg(F.max("text").alias("text"))
    links = successors(texts.select("id", F.char_length("text").cast("long").alias("n_chars")))

    wanted = links.select(F.col("id").alias("owner"), F.col("next_id").alias("id"), F.expr("n_chars div 4").alias("cut"))
    heads = texts.join(wanted, "id").select("owner", "cut", F.expr("substring(text, 1, int(cut))").alias("head"))
    edited = F.expr("concat(substring(text, 1, int(char_length(text) - cut)), head)")
    both = texts.join(heads, F.col("id") == F.col("owner")).select("id", "text", edited.alias("edited"))
    digests = F.array(
        F.struct(F.lit(False).alias("changed"), F.col("text").alias("body")),
        F.struct(F.lit(True).alias("changed"), F.col("edited").alias("body")),
    )
    bodies = both.select("id", F.explode(digests).alias("version")).select("id", "version.*")
    words = bodies.select("id", "changed", F.explode(words_of(F.col("body"))).alias("word"))
    hashes = both.select("id", F.sha2("edited", 256).alias("edited_sha256"))
    own = saved(paired_fingerprints(words, samples).join(hashes, "id"), "fingerprints")
    following = own.select(F.col("id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    compared = own.join(links, "id").join(following, "next_id").withColumns(
        {
            "near_edited": likeness("fingerprint", "edited_fingerprint", samples),
            "near_next": likeness("fingerprint", "next_fingerprint", samples),
        }
    )
    return compared.select(
        F.col("id").alias(id_column),
        "n_chars",
        "edited_sha256",
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
