"""Misspelt titles against every catalogue title of their kind and years."""

import random

from marquee.plans.title_matching import fuzzy_title_links

DRAW = random.Random(4)
KINDS = {"movie": "movie", "tvMovie": "movie", "tvSeries": "tv", "tvMiniSeries": "tv"}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def misspelt(title, edits):
    for _ in range(edits):
        at = DRAW.randrange(len(title) + 1)
        title = title[:at] + DRAW.choice(["", "a", "é", "😀", " "]) + title[at + DRAW.randrange(2):]
    return title


def nearest(titles, basics):
    for tmdb_id, title, kind, year, imdb_id in titles:
        if imdb_id:
            yield tmdb_id, title, imdb_id, 0, 0
            continue
        own, found = (title or "").strip(" ").lower(), {}
        for tconst, title_type, primary, original, start_year in basics:
            if KINDS.get(title_type) != kind or year is None or start_year not in map(str, (year - 1, year, year + 1)):
                continue
            for name in {(name or "").strip(" ").lower() for name in (primary, original)}:
                edits = distance(own, name)
                if own and name and 5 * edits <= max(len(own), len(name)):
                    found[tconst] = min(found.get(tconst, (edits, 1)), (edits, abs(int(start_year) - year)))
        for tconst, match in found.items():
            if match == min(found.values()):
                yield tmdb_id, title, tconst, *match


def test_nearest_titles_equal_all_pairs(spark):
    names = ["".join(DRAW.choices("abé 😀", [5, 5, 2, 2, 1], k=size)) for size in range(1, 41) for _ in range(5)]
    basics = [(f"tt{i}", DRAW.choice(list(KINDS)), name.upper(), DRAW.choice([None, name, misspelt(name, 2)]), DRAW.choice(["1999", "2000", "2001", None]))
              for i, name in enumerate(names)]
    titles = [(i, misspelt(DRAW.choice(names), DRAW.randrange(9)), DRAW.choice(["movie", "tv"]), DRAW.choice([1999, 2000, None]), None) for i in range(500)]
    titles += [(900, None, "movie", 2000, None), (901, " ", "tv", 2000, None), (902, "far off", "tv", 1950, "tt5")]
    got = fuzzy_title_links(
        spark.createDataFrame(titles, "tmdb_id long, title string, media_type string, release_year int, imdb_id string"),
        spark.createDataFrame(basics, "tconst string, title_type string, primary_title string, original_title string, start_year string"))
    expected = sorted(nearest(titles, basics))
    assert sorted(map(tuple, got.collect())) == expected and sum(row[3] > 1 for row in expected) > 30
