"""A small edge-case dataset. All data, including the malformed text, is synthetic."""

import json
import random

from tests.tables import (
    at,
    link,
    pay,
    payload,
    make_posting,
    make_raw_row,
    record,
    role,
    salary,
    skill,
    vacancy,
)

ROLES = [
    role(1, "data_analyst", group="analytics"),
    role(2, "data_scientist"),
    role(3, "product_analyst", "Analyst, Product"),
    role(9, "unused_role", "an unused role"),
]

SKILLS = [
    skill(1, "sql", "SQL"),
    skill(2, "python", "Python"),
    skill(3, "pandas"),
    skill(4, "a_b_testing", "AB"),
    skill(5, "go", "Go"),
    skill(6, "golang", "Go", is_active=False),
    skill(7, "учёт", "Учёт"),
    skill(8, "c++", "C++"),
    skill(20, "unused"),
]

RULES = [
    ("role", "risk_modeler", "Risk", None),
    ("role", "data_analyst", "analyst", "data"),
    ("role", "data_analyst", "data analyst", None),
    ("role", "data_scientist", "Исследователь", None),
    ("seniority", "senior", "sr.", None),
    ("seniority", "junior", "junior", None),
    ("skill", "sql", "SQL (joins)", None),
    ("skill", "sql", "sql", None),
    ("skill", "sql", "sql", None),
    ("skill", "c++", "C++", None),
    ("skill", "dotnet", ".NET", None),
    ("skill", "interop", "c++", ".net"),
    ("skill", "twice", "go", "go"),
    ("skill", "symbols", "++", None),
    ("skill", "учёт", "УЧЁТ", None),
]

TEXTS = [
    "C++.NET and SQL (joins)",
    "asp.net, c++11, mysql, sql_server, яsql",
    "go",
    "Go, go!",
    ".net before c++",
    "Sr. Analyst of Data",
    "sr.analyst  data",
    "Управленческий учёт\nи ++ риск",
    "Junior Исследователь, risk",
    'Datta  Anal-yst "quoted" \\ back',
    "Machine-Learning Enginer",
    "ML",
    "?!",
    "",
]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    "<h1>Busy</h1>",
    payload("cut")[:-1],
    payload("trailing") + " x",
    payload("closed") + "]",
    payload("one") + "," + payload("two"),
    "{}",
    " \n" + payload("padded") + "\r\n",
    '{"id": "first", "id": "last", "title": "T", "company": "C", "title": null, "name": "N"}',
    '{"id": 12.50, "title": 1e3, "company": true, "salary_from": 1.0e5, "salary_to": 120000.0}',
    '{"Id": "case", "Title": "T", "company": "C", "role_hint": "data analyst"}',
    '{"id": 0, "company": "C"}',
    '{"id": "0", "company": "C"}',
    '{"id": false, "title": "<br>"}',
    '{"id": [], "title": "&nbsp;", "company": " \\u001c"}',
    '{"id": "<p> </p>", "vacancy_id": null, "title": "T", "company": "C"}',
    payload(0),
    payload(" 7 "),
    payload("alias", title="<br>", name="Sr. Product &amp; Data ANALYST", level="jr"),
    payload("hidden", skills=[], key_skills="SQL"),
    payload("spanning", skills=["machine", None, " ", "learning", 7, "SQL, Git"]),
    payload("split", skills="Power&nbsp;BI;;|PostgreSQL\nAB tests, A / B testing"),
    payload(
        "list-like", skills='["python"]', description="<p>numpy</p>pandas_x &lt;b&gt;ml"
    ),
    payload("long", description="filler " * 20_000 + "hybrid sklearn", format="remote"),
    payload(
        "terms",
        title="Chief Data Officer",
        employment="Part&nbsp;Time",
        role="Scientist, Big Data",
    ),
    payload("place", location=" , A, B ,C,", country="<i></i>"),
    payload("one-piece", location="A", published_at="2026-04-01T01:00+03:00"),
    payload("no-pieces", location=", ,", city="Тверь", published_at="2026-02-30"),
    payload(
        "comma",
        salary_from="120,000",
        salary_to="120 000,505",
        currency="gbp",
        salary_period="hourly",
    ),
    payload("junk-pay", salary_from="1,200.50", salary_to="NaN", currency="usd"),
    payload(
        "equal",
        salary_from="5.004",
        salary_to=5,
        published_at="2026-07-01",
        salary_type="After_Tax",
    ),
    payload(
        "tiny", salary_from="-0.004", currency="Eur", compensation_period="per_year"
    ),
]

REJECTED_PAYLOADS = [
    payload("negative", salary_from=-1),
    payload("reversed", salary_from=2, salary_to=1),
    payload("overflow", salary_from=1, salary_to="9999999999,995"),
    payload("huge", salary_from="1e50", salary_to="-1e45"),
    payload("url", url="HTTP://example.invalid"),
    payload("future", published_at="2026-07-02T00:00:00.000001"),
]

FILES = [
    (
        "a.json",
        "manual",
        f"[{payload('f1')}, {payload(1)}, {payload('f1', title='Later')}, {{}}]",
    ),
    (
        "a.json",
        "manual",
        f'{{"found": 1, "items": [{payload("f1")}, {payload("f2", title="Ёж")}]}}',
    ),
    (
        "b.csv.JSON",
        "hh_ru",
        '[{"id": 1, "id": 2, "title": null, "name": "N", "company": "C", "n": [1.50, "x"]}]',
    ),
    ("empty.json", "manual", ""),
    ("none.json", "manual", " [ ] "),
    ("mixed.json", "manual", f"[{payload('f3')}, 7]"),
    ("nulls.json", "manual", f"[{payload('f3')}, null]"),
    ("texts.json", "manual", json.dumps([payload("f3")])),
    ("cut.json", "manual", f"[{payload('f4')}"),
    ("trailing.json", "manual", f"[{payload('f5')}] []"),
    ("object.json", "manual", payload("f6")),
    ("items.json", "manual", '{"items": {"id": 1}}'),
    ("aborted.json", "manual", f"[{payload('f7')}, {payload('f8', salary_from=-5)}]"),
    ("other [1]*.json", "Manual ~/", f"[{payload('f9')}]"),
    ("a.jsonl", "manual", payload("f10")),
    ("json", "manual", "[]"),
    ("", "", "[]"),
    (
        "_новый.CSV",
        "manual",
        'id,title,Title,company\r\nc1,"A, ""B""\r\nC",x,Co\\\r\n\r\nc2,T\r\nc3, T ,,Co,extra',
    ),
    (
        "twice.csv",
        "manual",
        'id,title,company,title\nc4,first,Co,last\nc5,first,Co\n,,\n""\nc6,a"b,"c"d,"open',
    ),
    ("header.csv", "manual", "id,title,company\n"),
    ("empty.csv", "manual", ""),
    ("long" * 100 + ".json", "manual", f"[{payload('f11')}]"),
    ("long" * 100 + ".json._COPYING_", "источник " * 3, "[]"),
]


def tables():
    """Return the rows of every table, keyed by table name."""
    return {
        "job_roles": ROLES,
        "skills": SKILLS,
        "taxonomy_rules": [
            {
                "rule_id": rule_id,
                "kind": kind,
                "code": code,
                "display_name": code.upper(),
                "term": term,
                "later_term": later_term,
            }
            for rule_id, (kind, code, term, later_term) in enumerate(RULES, start=1)
        ],
        "source_files": [
            {
                "file_id": file_id,
                "file_name": name,
                "source_name": source,
                "file_text": text,
            }
            | {"collected_at": at(f"2026-07-{9 - file_id % 3:02d}T23:30")}
            for file_id, (name, source, text) in enumerate(FILES, start=1)
        ],
        "source_records": _generate_feed_records(random.Random(1)),
        "staged_vacancies": _build_staged_entries(),
        **_generate_store_tables(random.Random(2)),
    }


def _generate_store_tables(rng):
    vacancy_ids = range(1, 161)
    amounts = [
        0,
        0,
        90,
        100.01,
        100.02,
        9_999.99,
        10_000,
        50_000,
        50_000,
        70_000.01,
        85_000,
        9_999_999_999.99,
    ]
    vacancies = [
        vacancy(
            vacancy_id,
            role_id=rng.choice([1, 1, 1, 2, 3]),
            seniority_level=rng.choice(
                ["intern", "junior", "junior", "middle", "unknown"]
            ),
            title=rng.choice(TEXTS),
            description_text=rng.choice(
                [None, f"text {rng.randrange(60)}", rng.choice(TEXTS)]
            ),
            vacancy_url=rng.choice(
                [None, "", f"https://example.invalid/{rng.randrange(50)}"]
            ),
            company_name=rng.choice(
                ["Ромашка", "РОМАШКА", "Acme", "acme ", "", f"Firm {vacancy_id}"]
            ),
            city=rng.choice([None, "Oakham", "oakham", ""]),
            country=rng.choice(["Russia", "Serbia", "(all)"]),
            published_at=rng.choice(
                [
                    None,
                    at("2025-10-31T23:59:59.999999"),
                    at("2025-12-01"),
                    at("2025-11-05"),
                ]
            ),
            collected_at=rng.choice(
                [
                    at("2025-12-31T23:59"),
                    at("2026-01-01"),
                    at("2026-03-01"),
                    at("2026-03-31"),
                ]
            ),
            is_active=rng.random() > 0.15,
        )
        for vacancy_id in vacancy_ids
    ]
    vacancies.append(
        vacancy(
            161, source_name="superjob", source_vacancy_id="1", seniority_level="lead"
        )
    )
    salaries = []
    for vacancy_id in rng.sample(vacancy_ids, 110):
        low, high = sorted(rng.choices(amounts, k=2))
        overrides = rng.choice(
            [{}] * 6 + [{"currency_code": "USD"}, {"salary_period": "year"}]
        )
        salaries.append(
            salary(
                vacancy_id,
                *rng.choice([(low, high), (low, None), (None, low)]),
                salary_comment="kept",
                **overrides,
            )
        )
    skill_probabilities = {
        1: 0.85,
        2: 0.6,
        3: 0.5,
        4: 0.3,
        5: 0.2,
        6: 0.2,
        7: 0.1,
        8: 0.02,
    }
    links = [
        link(vacancy_id, skill_id, rng.random() < 0.7)
        for vacancy_id in rng.sample(vacancy_ids, 140)
        for skill_id, probability in skill_probabilities.items()
        if rng.random() < probability
    ]
    raw_rows = [
        make_raw_row(
            vacancy_id,
            {
                "name": rng.choice(TEXTS),
                "body": rng.choice(TEXTS),
                "skills": rng.choice([rng.sample(TEXTS, 2), rng.choice(TEXTS)]),
                "meta": rng.choice(
                    [
                        {"promoted": True, "views": 1},
                        {"promoted": True},
                        {"promoted": "true"},
                        None,
                    ]
                ),
                "tags": rng.choice(
                    [
                        ["urgent", "relocation"],
                        ["relocation"],
                        ["Relocation"],
                        "relocation",
                    ]
                ),
            },
        )
        for vacancy_id in range(2, 120, 2)
    ]
    raw_rows += [make_raw_row(1, [1]), make_raw_row(3, None), make_raw_row(5, {})]
    return {
        "vacancies": vacancies,
        "salary_info": salaries,
        "vacancy_skills": links,
        "raw_source_metadata": raw_rows,
    }


def _generate_feed_records(rng):
    batches = [
        ("manual", "2026-07-01", EDGE_CASE_PAYLOADS),
        (
            "manual",
            "2026-07-02",
            [*REJECTED_PAYLOADS, payload(2, title="ML Engineer", skills="git")],
        ),
        ("MANUAL", "2026-07-03", [payload("unknown-source"), "{}"]),
        (
            "hh_ru",
            "2026-07-03T23:59:59",
            [
                payload(1),
                '{"company":"Example Works","title":"Data \\u0041nalyst","id":1}',
            ],
        ),
    ]
    # Skew about a third of these records to one vacancy. Some batches share a timestamp or arrive late.
    for collected_at in [
        "2026-08-10",
        "2026-08-20",
        "2026-08-20",
        "2026-07-20",
        "2026-09-01",
        "2026-08-25",
    ]:
        payloads = [
            payload(
                rng.choice(["busy", rng.randrange(1, 13), str(rng.randrange(1, 13))]),
                salary_from=rng.choice([None, 100, 100, 200]),
                **rng.choice(
                    [
                        {},
                        {},
                        {"title": "Junior Data Scientist", "skills": ["numpy"]},
                        {"currency": "USD"},
                    ]
                ),
            )
            for _ in range(20)
        ]
        batches.append(("manual", collected_at, payloads))
    records = []
    for batch_id, (source, collected_at, payloads) in enumerate(batches, start=1):
        for record_no, text in enumerate(payloads, start=1):
            records.append(
                record(len(records) + 1, text, batch_id, collected_at, source)
                | {"record_no": record_no}
            )
    return records


def _build_staged_entries():
    def make_skill_item(slug, is_required=True, **overrides):
        return {
            "skill_slug": slug,
            "skill_name": "Name",
            "is_required": is_required,
            "match_source": "manual",
        } | overrides

    lineage = {"source_payload": "{}", "parser_version": "by hand"}
    variations = [
        {
            "source_vacancy_id": "new",
            "title": "First",
            "skill_list": [
                make_skill_item("sql", False),
                make_skill_item("sql"),
                make_skill_item("rust"),
            ],
        },
        {
            "source_vacancy_id": "new",
            "title": "Second",
            "salary": pay(None, 2),
            "skill_list": [make_skill_item("sql")],
        },
        {
            "source_vacancy_id": "new",
            "salary": pay(1, 2.01),
            "lineage": lineage,
            "skill_list": [make_skill_item("go", False), make_skill_item("go")],
        },
        {"source_vacancy_id": "new", "title": None},
        {
            "source_vacancy_id": "bare",
            "role_code": "geo_analyst",
            "role_name": "Geo Analyst",
            "skill_list": [],
        },
        {"source_vacancy_id": "tab", "country": "\t"},
        *(
            {
                "source_vacancy_id": str(vacancy_id),
                "salary": pay(5, 5),
                "lineage": lineage,
                "skill_list": [make_skill_item("python", False)],
            }
            for vacancy_id in range(1, 12)
        ),
        {
            "source_name": "Manual",
            "role_code": "analyst\n",
            "role_group": "ML",
            "country": "  ",
        },
        {
            "source_name": None,
            "role_code": "",
            "seniority_level": "Junior",
            "work_format": "onsite",
        },
        {
            "employment_type": "full time",
            "published_at": at("2027-01-01"),
            "vacancy_url": " https://example.invalid",
        },
        {"salary": {}},
        {
            "salary": pay(
                -1, -2, currency_code="rub", gross_type="", salary_period="week"
            )
        },
        {"skill_list": [None]},
        {
            "skill_list": [
                make_skill_item("SQL", skill_category=" ", match_source="guess"),
                make_skill_item(None),
            ]
        },
        {"lineage": {"http_status": 600}},
    ]
    defaults = {
        "source_vacancy_id": "x",
        "role_code": "data_analyst",
        "role_name": "Renamed",
        "role_group": "data",
    }
    entries = [
        make_posting(entry_id=entry_id) | defaults | overrides
        for entry_id, overrides in enumerate(variations, start=1)
    ]
    return [*entries, entries[0], entries[-1]]
