"""Small edge-case tables: nulls at every nesting level, duplicates, a skewed visitor key, malformed text.

All data here is synthetic, including the corrupted lines and archives.
"""

import random
import zipfile

from tests.support import session, write_table, make_zip

DAYS = (
    *(
        "20160731",
        "20160801",
        "20161015",
        "20161231",
        "20170101",
        "20170115",
        "20170131",
        "20170201",
        "20170315",
    ),
    *(
        "20170430",
        "20170501",
        "20170630",
        "20170701",
        "20170706",
        "20170707",
        "20170728",
        "20170801",
        "20170802",
    ),
)
BAD_DAYS = (
    None,
    "",
    "20170231",
    "2017-01-15",
    "20170115\n",
    "201701",
    "２０１７０１１５",
    "00000101",
)
ACTIONS = ("0", "0", "0", "1", "1", "2", "2", "3", "5", "6", "10", "007")
BAD_ACTIONS = (None, "", "(not set)", " 3", "-1", "+2", "3\n", "٣", "1" * 19, "1.0")
COUNTRIES = (
    "Aland",
    "Aland",
    "Aland",
    "aland",
    "Aland ",
    "Ünïa",
    "𝒳land",
    "ｚland",
    'it\'s \\ "x"',
    "",
    "-",
    None,
)


def make_edge_case_sessions(count, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        has_purchase = rng.random() < 0.2
        actions = [
            rng.choice(BAD_ACTIONS if rng.random() < 0.1 else ACTIONS)
            for _ in range(rng.randrange(6))
        ]
        row = session(
            visitor=(
                "robot"
                if rng.random() < 0.33
                else rng.choice([None, "", "01", *map(str, range(150))])
            ),
            visit=rng.choice([None, -3, 1, 3, 23, 123]),
            date=rng.choice(BAD_DAYS if rng.random() < 0.1 else DAYS),
            actions=None if rng.random() < 0.05 else actions,
            visit_start_time=rng.choice(
                [
                    None,
                    -1,
                    0,
                    86_399,
                    86_400,
                    *(rng.randrange(900_000) for _ in range(6)),
                ]
            ),
            channel_grouping=rng.choice(["Direct", "Direct", "Social", "", None]),
            new_visits=rng.choice([1, 1, 1, None, None, 0]),
            bounces=rng.choice([None, None, 0, 1]),
            time_on_site=rng.choice([None, 5, 60, 61, rng.randrange(900)]),
            pageviews=rng.choice(
                [
                    None,
                    1,
                    2,
                    rng.randrange(8) + 25 * has_purchase,
                    rng.randrange(8) + 9 * has_purchase,
                ]
            ),
            transactions=rng.choice([1, 1, 2, 0, -1]) if has_purchase else None,
            transaction_revenue=(
                rng.choice([None, 5_000_000, 7]) if has_purchase else None
            ),
            operating_system=rng.choice(["Pear", "Door", "", None]),
            is_mobile=rng.choice([True, False, None]),
            device_category=rng.choice(["desktop", "mobile", None]),
            country=rng.choice(COUNTRIES),
            city=rng.choice(["Town", None]),
            source=rng.choice(
                ["(direct)", "", None, f"site{rng.randrange(40)}.example"]
            ),
            medium=rng.choice(["organic", None]),
        )
        if rng.random() < 0.1:
            row[rng.choice(["totals", "device", "geo_network", "traffic_source"])] = (
                None
            )
        if row.get("hits") and rng.random() < 0.2:
            row["hits"].insert(
                1, rng.choice([None, {}, {"page": {"page_path": "/" + "p" * 2000}}])
            )
        rows += [row] * rng.choice([1, 1, 1, 1, 1, 2, 3])
    return rows


def make_edge_case_shards(count, seed):
    rng = random.Random(seed)
    suffixes = [
        *DAYS,
        *DAYS[4:7],
        "intraday_20170115",
        "intraday_20170701",
        "intraday_20170803",
    ]
    rows = [
        row | {"table_suffix": rng.choice(suffixes)}
        for row in make_edge_case_sessions(count, seed)
    ]
    return rows + rng.choices(rows, k=60) + [rows[0]] * 200


def make_edge_case_words():
    rng = random.Random(3)
    words = [
        "raisin",
        "praising",
        "raisinraisin",
        "Raisin",
        "raisin ",
        "raison",
        "huzzah",
        "Huzzah",
        "",
        None,
        "a",
    ]
    words += [
        "aaaa",
        "50%",
        "a_b",
        "a.b",
        "a\\b",
        "café",
        "café",
        "𝒳",
        "ｚ",
        "x" * 3000 + "raisin",
        "a\nb",
    ]
    return [
        (
            rng.choice(words),
            rng.choice([None, 0, -2, 1, 1, 2, 90]),
            rng.choice(["one", "two", "", None]),
            0,
        )
        for _ in range(400)
    ]


def make_edge_case_searches():
    terms = [
        "raisin",
        "raisin",
        "rai",
        "ra",
        "raisins",
        "",
        None,
        "a",
        "aa",
        "%",
        "_",
        ".",
        "\\",
        "é",
        "e",
        "𝒳",
    ]
    searches = [
        (kind, term)
        for kind in ("contains", "exact", "prefix")
        for term in [*terms, "x" * 2999 + "r", "\n"]
    ]
    return [(search_id, *search) for search_id, search in enumerate(searches)]


def make_edge_case_name_counts():
    rng = random.Random(4)
    names = [None, "", "Ann", "ann", "Ann ", "Émile", "𝒳", "ｚ", *"BCDEFGHI"]
    genders = ["F", "F", "M", "M", "f", None]
    counts = [None, 0, 5, 5, 5, 6, 40]
    years = [2007, 2009, 2010, 2011]
    return [(*map(rng.choice, (names, genders, counts, years)), 1) for _ in range(500)]


GOOD_LINES = (
    "Ann,F,3",
    "Ann,F,3\r",
    " Bo ,m,-007",
    '"Cy",,',
    ",,",
    "",
    "\r",
    "Zoë\r,F,5",
    "A B,F,999999999999999",
)
BAD_LINES = (
    "name,gender,count",
    "Ann;F;3",
    "Ann,F",
    "Ann,F,3,",
    "Ann,F, 3",
    "Ann,F,+3",
    "Ann,F,-",
    "Ann,F,3\r\r",
)
BAD_LINES += (
    "Ann,F,٣",
    "Ann,F," + "1" * 19,
    '"Ann,Jo",F,3',
    " ",
    "\r\r",
    "Ann,F,3\u0085",
)


def make_edge_case_name_lines():
    files = {"good.txt": GOOD_LINES, "worst.txt": BAD_LINES}
    files |= {
        f"bad_{index}.txt": (*GOOD_LINES[:2], bad_line)
        for index, bad_line in enumerate(BAD_LINES)
    }
    return [
        (path, line_number, line)
        for path, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def make_edge_case_archives():
    valid_text = "\n".join(GOOD_LINES)
    valid_zip = make_zip(
        [
            ("yob2010.txt", valid_text),
            ("yob2011.txt", "Di,F,9\r\nEd,M,\r\n"),
            ("yob2012.txt", ""),
        ]
    )
    unmatched_filenames = [
        "yob2010.txt.bak",
        "old/yob2010.txt",
        "yob201.txt",
        "yob٢٠١٠.txt",
        "yob2010.txt\n",
        "yob2010xtxt",
    ]
    contents = [
        valid_zip,
        valid_zip,
        valid_zip[:-10],
        valid_zip[40:],
        b"",
        b"<html>Not found</html>",
        make_zip([]),
        make_zip([(name, "Xe,F,1") for name in unmatched_filenames]),
        make_zip(
            [("yob2010.txt", "Zoë,F,5".encode("latin-1")), ("yob2009.txt", "Al,M,5")]
        ),
        make_zip([("yob2010.txt", "Flipped,F,1")], zipfile.ZIP_STORED).replace(
            b"Flipped", b"Flopped"
        ),
        make_zip(
            [
                (
                    "yob2010.txt",
                    "\n".join(
                        f"N{n % 9},{'FM'[n % 2]},{n % 7 or ''}" for n in range(40)
                    )
                    + "\n,M,",
                )
            ]
        ),
        *(
            make_zip([("yob2010.txt", f"{valid_text}\n{bad_line}\n{valid_text}")])
            for bad_line in BAD_LINES
        ),
    ]
    return [
        {"archive_id": archive_id, "content": content}
        for archive_id, content in enumerate(contents)
    ]


def make_edge_case_models():
    purchase_terms = [
        ("intercept", "(intercept)", None, -1.5),
        ("numeric", "pageviews", None, 1.25, 4.0, 8.0),
        ("category", "os", "Pear", 0.5),
        ("category", "os", None, 9.0),
        ("category", "is_mobile", "true", -0.5),
        ("category", "is_mobile", None, 0.25),
        ("category", "is_mobile", None, 0.125),
        *(
            ("category", "country", name, index / 7)
            for index, name in enumerate(dict.fromkeys(COUNTRIES[:10]))
        ),
    ]
    candidate_terms = [
        purchase_terms[0],
        ("numeric", "pageviews", None, 3.0, 4.0, 0.0),
        *purchase_terms[2:5],
        *purchase_terms[8:],
    ]
    return_terms = [
        ("intercept", "(intercept)", None, -2.0),
        ("numeric", "latest_ecommerce_progress", None, 0.9, 1.0, 1.6),
        ("numeric", "bounces", None, -0.25, None, 0.5),
        ("numeric", "time_on_site", None, 0.08, 90.0, 200.0),
        ("numeric", "pageviews", None, 0.05, 3.5, 6.0),
        ("category", "source", "", 0.3),
        ("category", "source", None, -0.3),
        ("category", "medium", "organic", 0.1),
        ("category", "channel_grouping", "Direct", 0.2),
        ("category", "device_category", None, 0.4),
        ("category", "country", "Aland", 0.6),
    ]
    models = {
        "purchase_live": purchase_terms,
        "purchase_candidate": candidate_terms,
        "return_live": return_terms,
    }
    terms = [(name, *term) for name, model in models.items() for term in model]
    return [(term_id, *term) for term_id, term in enumerate(terms)]


def write_edge_case_tables(data_dir):
    tables = {
        "web_sessions": make_edge_case_sessions(900, seed=1),
        "session_shards": make_edge_case_shards(700, seed=2),
        "word_counts": make_edge_case_words(),
        "word_searches": make_edge_case_searches(),
        "name_counts": make_edge_case_name_counts(),
        "name_lines": make_edge_case_name_lines(),
        "name_archives": make_edge_case_archives(),
        "stored_models": make_edge_case_models(),
    }
    for table, rows in tables.items():
        write_table(data_dir, table, rows)
