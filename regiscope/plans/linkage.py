"""Finding legal units that were probably registered twice.

Cut a name into ``k + n`` pieces: whatever ``k`` edits are made, at least ``n`` pieces stay as they are.
So two names at most ``k`` edits apart agree on some ``n`` pieces of the longer one, at nearly the same
places.  Names are only compared where so many pieces are found, and no pair within the allowed distance
is missed.  Several pieces together are rare even where each of them is a frequent word.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.plans.profiles import head_offices
from regiscope.schemas import DEPARTMENT, SIREN

NAME = "denominationUniteLegale"
#: A name may differ from another in one of so many characters of the longer one.
CHARACTERS_PER_EDIT = 10
#: On how many pieces names must agree, by the number of edits.  Where more edits are allowed, it is one piece
#: of ``LONG_PIECE`` characters, since long names can be cut in very many ways.
PIECES_AGREED = {1: 3, 2: 3, 3: 2, 4: 2}
LONG_PIECE = 8
#: Where to look for agreed pieces.  ``layout`` says which pieces they are; ``own`` marks the name's own pieces.
PLACES = "array<struct<layout:string, start_1:int, width_1:int, start_2:int, width_2:int, start_3:int, width_3:int, own:boolean>>"


def comparable_name(name: str = NAME):
    """A name in upper case, without outer spaces and with single inner ones; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.upper(name), " +", " ")), F.lit(""))


def piece_places():
    """A function from a name's length to every place where pieces of an equally long or longer name can be found in it.

    Each edit counts for one piece: its own, or the nearest free one if that has an edit already.  So between two
    agreed pieces the text moves by no more than the number of pieces left out there.

    A place is told by the widths of its pieces, not by the longer name's length, since names of nearly the same
    length have most places in common.
    """

    def find(size):
        places = {}
        for whole in range(size, size * CHARACTERS_PER_EDIT // (CHARACTERS_PER_EDIT - 1) + 1):
            edits = whole // CHARACTERS_PER_EDIT
            if not edits:
                continue
            agreed = PIECES_AGREED.get(edits, 1)
            pieces = edits + agreed
            width, wider = (LONG_PIECE, 0) if agreed == 1 else divmod(whole, pieces)  # the first pieces are one character wider
            cuts = [p * width + min(p, wider) for p in range(pieces + 1)]
            for kept in combinations(range(pieces), agreed):
                ways = {(0, 0, ())}  # how far the text has moved, after how many edits, and where the pieces so far start
                for before, p in zip((-1, *kept), kept, strict=False):
                    left_out = p - before - 1
                    ways = {
                        (moved + by, used + left_out, (*starts, cuts[p] + moved + by))
                        for moved, used, starts in ways
                        for by in range(-left_out, left_out + 1)
                    }
                widths = [cuts[p + 1] - cuts[p] for p in kept]
                for moved, used, starts in ways:
                    left = 0 if cuts[kept[-1] + 1] == whole else edits - used
                    if abs(size - whole - moved) <= left and starts[0] >= 0 and starts[-1] + widths[-1] <= size:
                        spans = [x for start, length in zip(starts, widths, strict=True) for x in (start + 1, length)]
                        place = (f"{kept}{widths}", *spans, *[0] * (6 - len(spans)))
                        own = whole == size and starts == tuple(cuts[p] for p in kept)
                        places[place] = places.get(place, False) or own
        return [(*place, own) for place, own in places.items()]

    return find


def names_to_compare(names: DataFrame) -> DataFrame:
    """(dpt, a, b) for different names with enough pieces in common, a and b being structs of the other columns.

    Every close pair is among them, with the shorter name as a; some come more than once.  Pieces meet by a short
    hash: where different pieces have the same one, two more names are compared.
    """
    # A size that cannot be NULL adds no condition to the names, so Spark shares their computation with other uses.
    sized = names.withColumn("size", F.coalesce(F.length("name"), F.lit(0)))
    layouts = sized.select("size").distinct().select("size", F.inline(F.udf(piece_places(), PLACES)("size")))
    pieces = [F.substring("name", F.col(f"start_{i}"), F.col(f"width_{i}")) for i in (1, 2, 3)]
    searched = sized.join(F.broadcast(layouts), "size").select(F.hash("layout", *pieces).alias("pieces"), *names.columns, "own")
    shorter, longer = searched.drop("own").alias("a"), searched.where("own").drop("own").alias("b")
    met = shorter.join(longer, (F.col("a.pieces") == F.col("b.pieces")) & (F.col(f"a.{DEPARTMENT}") == F.col(f"b.{DEPARTMENT}")))
    in_order = "length(a.name) < length(b.name) OR length(a.name) = length(b.name) AND a.name < b.name"
    others = [c for c in names.columns if c != DEPARTMENT]
    return met.where(in_order).select(f"a.{DEPARTMENT}", *[F.struct(*[f"{x}.{c}" for c in others]).alias(x) for x in "ab"])


def _close_names(names: DataFrame) -> DataFrame:
    """(dpt, a, b, distance) for the pairs of ``names_to_compare`` that are close."""
    edits = f"CAST(greatest(length(a.name), length(b.name)) / {CHARACTERS_PER_EDIT} AS INT)"
    # Above the allowed number of edits, Spark stops counting and gives -1.
    return names_to_compare(names).withColumn("distance", F.expr(f"levenshtein(a.name, b.name, {edits})")).where("distance >= 0")


def similar_names(names: DataFrame) -> DataFrame:
    """(dpt, name, other, distance) for distinct names of one department that are close; both ways round.

    ``names`` has dpt and name, without repeats.  The distance counts characters inserted, deleted or
    replaced, and may reach a tenth of the longer name.
    """
    pairs = _close_names(names.select(DEPARTMENT, "name")).select(DEPARTMENT, F.col("a.name").alias("name"), F.col("b.name").alias("other"), "distance")
    return pairs.union(pairs.select(DEPARTMENT, "other", "name", "distance")).distinct()


def likely_duplicate_legal_units(establishments: DataFrame, legal_units: DataFrame) -> DataFrame:
    """(siren, duplicate_siren, distance): each legal unit's most similar namesake in its department.

    A legal unit's department is that of its head office.  Ties go to the smallest siren.  Legal
    units without a name or a department have no row, nor have those without a likely duplicate.

    Units with equal names stand behind one row per name, so a name that thousands of them bear is
    compared once.
    """
    placed = head_offices(establishments).where("head_dpt IS NOT NULL").select(SIREN, F.col("head_dpt").alias(DEPARTMENT))
    named = legal_units.select(SIREN, comparable_name().alias("name")).where("name IS NOT NULL").join(placed, SIREN)
    smallest = F.min(SIREN)
    names = named.groupBy(DEPARTMENT, "name").agg(smallest.alias("first"))
    both_ways = F.array(*[F.struct(F.col(f"{x}.name").alias("name"), F.struct("distance", F.col(f"{y}.first").alias("duplicate")).alias("near")) for x, y in ("ab", "ba")])
    others = (
        _close_names(names)
        .select(DEPARTMENT, F.inline(both_ways))
        .groupBy(DEPARTMENT, "name")
        .agg(F.min("near").alias("nearest"))
    )
    # The first of several units with one name takes the second of them, all others take the first.
    second = named.join(names, [DEPARTMENT, "name"]).where(f"{SIREN} != first").groupBy(DEPARTMENT, "name").agg(smallest.alias("second"))
    known = names.join(second, [DEPARTMENT, "name"], "left").join(others, [DEPARTMENT, "name"], "left").where("second IS NOT NULL OR nearest IS NOT NULL")
    same = F.when(F.col(SIREN) == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return named.join(known, [DEPARTMENT, "name"]).select(
        SIREN,
        F.when(F.col("second").isNull(), F.col("nearest.duplicate")).otherwise(same).alias("duplicate_siren"),
        F.when(F.col("second").isNull(), F.col("nearest.distance")).otherwise(0).cast("int").alias("distance"),
    )
