"""Tabular text inside landed rows: CSV lines and HTML tables, parsed with JVM string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapline.functions.text import decode_entities, strip_spaces

# Split on commas that are outside double quotes.
CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line; quotes around a field are removed, '""' becomes '"'."""
    return F.transform(
        F.split(line, CSV_SPLIT),
        lambda f: F.when(
            f.rlike(r'^\s*".*"\s*$'),
            F.replace(F.regexp_extract(f, r'^\s*"(.*)"\s*$', 1), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


#: Text that a browser does not show, and tags that lay out a table.
HIDDEN = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
LAYOUT = r"(?i)</?(?:table|thead|tbody|tfoot|caption|tr|td|th)\b[^>]*>"


def without_nested_tables(html: Column) -> Column:
    """The page with every table inside another one reduced to its text, so that rows and cells can't be mixed up.

    The page is cut where tables begin and end, and the pieces are joined again while their depth is tracked.
    """
    pieces = F.split(F.regexp_replace(html, HIDDEN, ""), r"(?i)(?=<table\b|</table\b)")

    def join(page: Column, piece: Column) -> Column:
        opens, closes = piece.rlike(r"(?i)^<table\b"), piece.rlike(r"(?i)^</table\b")
        # A closing tag still belongs to the table that it ends.
        inside = page["depth"] + opens.cast("int")
        kept = F.when(inside > 1, F.regexp_replace(piece, LAYOUT, " ")).otherwise(piece)
        # Text behind the end of a nested table belongs to the outer cell and holds its further tags.
        tail = F.regexp_replace(piece, r"(?is)^</table\b[^>]*>", " ")
        kept = F.when(closes & (page["depth"] == 2), tail).otherwise(kept)
        return F.struct(F.greatest(inside - closes.cast("int"), F.lit(0)).alias("depth"), F.concat(page["html"], kept).alias("html"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("html"))
    return F.aggregate(pieces, start, join, lambda page: page["html"])


def first_tbody(html: Column) -> Column:
    """The inner text of the first ``tbody`` element, or ''; its end tag may be left out."""
    return F.regexp_extract(html, r"(?is)<tbody\b[^>]*>(.*?)(?:</?tbody\b|<tfoot\b|</table\b|$)", 1)


def table_rows(fragment: Column) -> Column:
    """Inner text of every ``tr`` in a fragment without nested tables; end tags may be left out."""
    return F.regexp_extract_all(fragment, F.lit(r"(?is)<tr\b[^>]*>(.*?)(?=</?tr\b|$)"), 1)


def _span(cell: Column, name: str) -> Column:
    number = F.regexp_extract(cell, rf"(?is)^<t[dh]\b[^>]*\s{name}\s*=\s*[\"']?\s*(\d{{1,4}})", 1)
    return F.greatest(F.coalesce(number.try_cast("int"), F.lit(1)), F.lit(1))


def row_cells(row: Column) -> Column:
    """The cells of a row: cleaned ``text`` (tags removed, entities decoded, surrounding space stripped) and spans."""
    cells = F.regexp_extract_all(row, F.lit(r"(?is)(<t[dh]\b[^>]*>.*?)(?=</?t[dh]\b|$)"), 1)
    return F.transform(cells, lambda c: F.struct(
        strip_spaces(decode_entities(F.regexp_replace(c, r"<[^>]*>", ""))).alias("text"), _span(c, "colspan").alias("across"), _span(c, "rowspan").alias("down")
    ))


def table_grid(fragment: Column) -> Column:
    """The rows of a fragment as arrays of cell texts, as a browser lays them out.

    A cell that spans columns or rows shows its text in each of them; the cells of later rows move
    past those that reach down from above. Rows without a ``td`` are left out.
    """
    rows = F.filter(table_rows(fragment), lambda row: row.rlike(r"(?i)<td\b"))
    # First the cells with spans along the row, each column on its own.
    flat = F.transform(rows, lambda row: F.flatten(F.transform(row_cells(row), lambda c: F.array_repeat(F.struct(c["text"], c["down"]), c["across"]))))

    def place(table: Column, cells: Column) -> Column:
        taken = F.transform(table["hanging"], lambda h: h["at"])
        free = F.array_except(F.sequence(F.lit(0), F.size(cells) + F.size(taken)), taken)
        own = F.transform(cells, lambda c, i: F.struct(F.get(free, i).alias("at"), (c["down"] - 1).alias("left"), c["text"].alias("text")))
        above = F.transform(table["hanging"], lambda h: F.struct(h["at"], (h["left"] - 1).alias("left"), h["text"]))
        return F.struct(F.array_sort(F.concat(own, above)).alias("row"), table["rows"].alias("rows"))

    def keep(placed: Column) -> Column:
        texts = F.transform(placed["row"], lambda c: c["text"])
        return F.struct(F.filter(placed["row"], lambda c: c["left"] > 0).alias("hanging"), F.concat(placed["rows"], F.array(texts)).alias("rows"))

    start = F.struct(F.array().cast("array<struct<at:int,left:int,text:string>>").alias("hanging"), F.array().cast("array<array<string>>").alias("rows"))
    # An array of one lends its element a name, so that a row is placed once and then used twice.
    return F.aggregate(flat, start, lambda table, cells: F.get(F.transform(F.array(place(table, cells)), keep), F.lit(0)), lambda table: table["rows"])
