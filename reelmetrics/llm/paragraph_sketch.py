"""Fingerprint texts by their paragraphs, and find which paragraphs differ between two versions.

The fingerprint is an invertible Bloom lookup table.  Each paragraph's digest is
put into three cells, one in each third of the table; a cell holds how many
digests it got, their XOR and the XOR of their checksums.  Cells of two versions
are subtracted, so common paragraphs cancel out.  A cell that is left with a
single digest gives it away; taking it out of its other cells frees the next
ones.

A fingerprint has as many small tables as its text needs, each for the digests
that end in the same bits, so the work grows with the number of paragraphs.  A
version with fewer tables than the other is dealt into as many.  If the digests
of a table stay tangled, that table is made again with more cells.

Paragraphs are lines.  Long lines also end after some words, which a hash of the
word and the one before it chooses, so an insertion changes only the paragraph
around it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One of so many words ends a paragraph.
WORDS = 32
#: Digests of a version in one table at most, on average, and cells in a third of it.
TABLE = 12
THIRD = 8
#: Times that each third is searched for single digests.
ROUNDS = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.transform(F.array(value), use)[0]


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraphs in order of value; null and empty texts have none."""
    def end(found: Column) -> Column:
        chosen = lambda word, k: F.pmod(F.xxhash64(word, F.get(found, k - 1)), F.lit(WORDS)) == 0
        return F.transform(found, lambda word, k: F.when(chosen(word, k), F.concat(word, F.lit("\n"))).otherwise(word))

    marked = F.array_join(_let(F.split(F.coalesce(text, F.lit("")), r"(?<=[\s。，、！？])"), end), "")
    lines = F.filter(F.split(marked, "\n"), lambda line: line != "")
    return F.array_sort(F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line))))


def _tables(found: Column) -> Column:
    """How many times the digests are halved to fit into tables."""
    return F.ceil(F.log2(F.greatest(F.size(found) / TABLE, F.lit(1.0)))).cast("int")


def _dealt(found: Column, halvings: Column) -> Column:
    """Digests dealt into 2**``halvings`` tables, by one more of their last bits each time."""
    def halve(tables: Column, k: Column) -> Column:
        bit = lambda x: F.call_function("shiftright", x, k - 1).bitwiseAND(F.lit(1))
        return F.flatten(F.transform(tables, lambda own: F.array(F.filter(own, lambda x: bit(x) == 0), F.filter(own, lambda x: bit(x) == 1))))

    steps = F.when(halvings > 0, F.sequence(F.lit(1), halvings)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.array(found), halve)


def _places(third: int) -> Column:
    """The cells of a table: digests belong into one if their bits from ``shift`` on are ``bits``."""
    return F.array(*[F.struct(F.lit(24 + 12 * part).alias("shift"), F.lit(bits).cast("long").alias("bits"))
                     for part in range(3) for bits in range(third)])


def _inside(key: Column, place: Column, third: int) -> Column:
    return F.call_function("shiftright", key, place["shift"]).bitwiseAND(F.lit(third - 1).cast("long")) == place["bits"]


def _cells(own: Column, third: int) -> Column:
    """The cells of one table: 3 * ``third`` of (n, key, sum)."""
    def cell(place: Column) -> Column:
        return _let(F.filter(own, lambda x: _inside(x, place, third)), lambda inside: F.struct(
            F.size(inside).alias("n"), F.aggregate(inside, F.lit(0).cast("long"), lambda total, x: total.bitwiseXOR(x)).alias("key"),
            F.aggregate(inside, F.lit(0), lambda total, x: total.bitwiseXOR(F.hash(x))).alias("sum")))

    return F.transform(_places(third), cell)


def fingerprint(found: Column) -> Column:
    """Tables of cells for a text's digests."""
    return F.transform(_dealt(found, _tables(found)), lambda own: _cells(own, THIRD))


def written(tables: Column) -> Column:
    """A fingerprint as a string: cells as count, keys and checksums in hexadecimal digits; empty cells are blank."""
    def write(c: Column) -> Column:
        return F.when(c["n"] == 0, F.lit("")).otherwise(F.concat_ws(".", c["n"].cast("string"), F.hex(c["key"]), F.hex(c["sum"].cast("long").bitwiseAND(0xFFFFFFFF))))

    return F.array_join(F.transform(tables, lambda cells: F.array_join(F.transform(cells, write), "-")), "/")


def _peeled(a: Column, b: Column, third: int) -> Column:
    """Digests that only one of two tables has, or null if some stay tangled."""
    apart = F.zip_with(a, b, lambda x, y: F.struct((x["n"] - y["n"]).alias("n"), x["key"].bitwiseXOR(y["key"]).alias("key"),
                                                   x["sum"].bitwiseXOR(y["sum"]).alias("sum")))

    def take(c: Column, x: Column) -> Column:
        return F.struct((c["n"] - x["n"]).alias("n"), c["key"].bitwiseXOR(x["key"]).alias("key"), c["sum"].bitwiseXOR(x["sum"]).alias("sum"))

    def peel(at: Column, part: Column) -> Column:
        # One third at a time, in which a digest has only one cell.
        single = F.filter(F.slice(at["cells"], part * third + 1, third), lambda c: (F.abs(c["n"]) == 1) & (F.hash(c["key"]) == c["sum"]))

        def without(own: Column) -> Column:
            def left(c: Column, place: Column) -> Column:
                return F.aggregate(F.filter(own, lambda x: _inside(x["key"], place, third)), c, take)

            return F.when(F.size(own) == 0, at).otherwise(F.struct(
                F.zip_with(at["cells"], _places(third), left).alias("cells"), F.concat(at["found"], own["key"]).alias("found")))

        return _let(single, without)

    start = F.struct(apart.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    end = F.aggregate(F.array(*map(F.lit, [*range(3)] * ROUNDS)), start, peel)
    return _let(end, lambda s: F.when(~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0)), s["found"]))


def differing(a: Column, b: Column, of_a: Column, of_b: Column) -> Column:
    """Digests that only one of two versions has, from their fingerprints ``of_a`` and ``of_b``.

    Their digests ``a`` and ``b`` are needed where a fingerprint has too few
    tables or cells: a table that stays tangled gets twice as many cells, then
    eight times.  What may be left even then is compared digest by digest.
    """
    def compare(x: Column) -> Column:
        def table(own: Column, cells: Column) -> Column:
            larger = [_peeled(_cells(own["a"], third), _cells(own["b"], third), third) for third in (2 * THIRD, 8 * THIRD)]
            return F.coalesce(_peeled(cells["a"], cells["b"], THIRD), *larger,
                              F.concat(F.array_except(own["a"], own["b"]), F.array_except(own["b"], own["a"])))

        pair = lambda p, q: F.struct(p.alias("a"), q.alias("b"))
        return F.flatten(F.zip_with(F.zip_with(x["a"], x["b"], pair), F.zip_with(x["of_a"], x["of_b"], pair), table))

    def deal(halvings: Column) -> Column:
        def grown(dealt: Column, tables: Column) -> Column:
            return F.when(F.size(tables) == F.size(dealt), tables).otherwise(F.transform(dealt, lambda own: _cells(own, THIRD)))

        return _let(F.struct(_dealt(a, halvings).alias("a"), _dealt(b, halvings).alias("b")), lambda x: F.struct(
            x["a"].alias("a"), x["b"].alias("b"), grown(x["a"], of_a).alias("of_a"), grown(x["b"], of_b).alias("of_b")))

    return _let(_let(F.greatest(_tables(a), _tables(b)), deal), compare)


def likeness(a: Column, b: Column, of_a: Column, of_b: Column) -> Column:
    """Common paragraphs as a share of all distinct ones of two versions; 1 for two texts without any."""
    total = F.size(a) + F.size(b)
    return _let(F.size(differing(a, b, of_a, of_b)), lambda d: F.when(total == 0, F.lit(1.0)).otherwise((total - d) / (total + d)))
