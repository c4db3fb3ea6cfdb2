"""Bulk tab-separated files: a gzipped round trip reads back exactly the text landed."""

import datetime as dt
import gzip
import tempfile

from compare import normalised_rows
from conftest import folder_or_skip
from marquee import schemas
from marquee.sources import bulk


def write_tsv(path, header, rows):
    with gzip.open(path, "wt", encoding="utf-8", newline="") as out:
        out.write("\t".join(header) + "\n")
        for r in rows:
            out.write("\t".join(r) + "\n")


def test_basics_file_round_trip_keeps_quotes_blanks_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="marquee-tsv-")
    header = [f.name for f in schemas.TITLE_BASICS_TEXT.fields]
    # Made-up catalogue lines, with an unmatched quote, blanks, NA and a \N year.
    rows = [["tt0000001", "movie", '"Quote Start', "Trailing  ", "0", "\\N", "\\N", "90", "Drama"],
            ["tt0000002", "short", "Short", "Short", "0", "2001", "\\N", "5", "Comedy"],
            ["tt0000003", "tvMovie", "NA", "Été", "1", "1999", "\\N", "\\N", "Drama,Family"]]
    write_tsv(f"{folder}/title.basics.tsv.gz", header, rows)
    scanned = bulk.title_basics_scan(bulk.read_tsv(spark, f"{folder}/title.basics.tsv.gz", schemas.TITLE_BASICS_TEXT))
    got = sorted(tuple(r) for r in scanned.collect())
    assert got == [("tt0000001", "movie", '"Quote Start', "Trailing  ", "0", None, None, "90", "Drama"),
                   ("tt0000003", "tvMovie", "NA", "Été", "1", "1999", None, None, "Drama,Family")]


def test_ratings_file_round_trip_matches_the_table_scan(spark, data_root):
    folder = tempfile.mkdtemp(prefix="marquee-tsv-")
    table = spark.read.parquet(f"{folder_or_skip(data_root, 'odd')}/title_ratings.parquet")
    first = table.agg({"landed_at": "min"}).first()[0]
    drop = table.filter(table.landed_at == first).select("tconst", "averageRating", "numVotes").collect()
    write_tsv(f"{folder}/title.ratings.tsv.gz", ["tconst", "averageRating", "numVotes"],
              [[r.tconst, r.averageRating, r.numVotes] for r in drop])
    from_file = bulk.title_ratings_scan(bulk.ratings_file_with_landing(spark, f"{folder}/title.ratings.tsv.gz", first))
    from_table = bulk.title_ratings_scan(table.filter(table.landed_at == first))
    cols = from_table.columns
    assert normalised_rows(cols, [tuple(r) for r in from_file.collect()]) == \
        normalised_rows(cols, [tuple(r) for r in from_table.collect()])
    assert isinstance(first, dt.datetime)
