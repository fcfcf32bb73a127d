"""Test reports, audits, insights and store jobs on small synthetic datasets against hand-calculated results."""

import math
from datetime import date
from functools import partial

import pytest

from tests.tables import (
    at,
    link,
    pay,
    payload,
    make_posting,
    make_raw_row,
    role,
    rows_of,
    salary,
    skill,
    vacancy,
    write_data_dir,
)
from vacancylake.insights import queries as insights
from vacancylake.quality import queries as quality
from vacancylake.reports import queries as reports
from vacancylake.store import queries as store

ROLES = [
    role(1, "data_analyst", "Zed Analyst"),
    role(2, "ml_engineer", "ML"),
    role(3, "unused", "aside"),
]
SKILLS = [
    skill(1, "sql", "SQL"),
    skill(2, "python", "python"),
    skill(3, "git", "Git"),
    skill(4, "github", "Git"),
]
MORE_SKILLS = [skill(skill_id, f"s{skill_id}") for skill_id in range(10, 23)]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on the given tables and returns the selected columns as sorted tuples."""

    def run_query(query, columns, links=(), salaries=(), **tables):
        default_tables = {
            "job_roles": ROLES,
            "skills": SKILLS + MORE_SKILLS,
            "vacancy_skills": [
                link(vacancy_id, skill_id)
                for vacancy_id, skill_ids in dict(links).items()
                for skill_id in skill_ids
            ],
            "salary_info": [salary(*item) for item in dict(salaries).items()],
        }
        result_df = query(
            spark, write_data_dir(tmp_path, **default_tables | tables)
        ).select(*columns.split())
        return [
            tuple(row.values()) for row in rows_of(result_df.orderBy(*columns.split()))
        ]

    return run_query


def vacancies(ids, **values):
    return [vacancy(vacancy_id, **values) for vacancy_id in ids]


def entries(*overrides):
    valid_defaults = {
        "source_vacancy_id": "x",
        "role_code": "a_1",
        "role_name": "A",
        "role_group": "ml",
    }
    return [
        make_posting(entry_id=entry_id) | valid_defaults | values
        for entry_id, values in enumerate(overrides)
    ] * 2


def test_largest_cohort_tie_is_broken_by_row_order(run):
    vacancy_rows = (
        vacancies([1, 2, 3])
        + vacancies([4, 5, 6], role_id=2, seniority_level="intern")
        + vacancies([7], role_id=2)
    )
    columns = (
        "row_no role_code seniority_level coverage_pct median_salary_mid is_largest"
    )
    assert run(
        reports.entry_level_report,
        columns,
        vacancies=vacancy_rows,
        salaries={1: 100, 2: 100.01},
    ) == [
        (1, "ml_engineer", "intern", 0, None, True),
        (2, "data_analyst", "junior", 66.67, 100.005, False),
        (3, "ml_engineer", "junior", 0, None, False),
    ]


def test_period_options_use_only_first_three_skills(run):
    vacancy_rows = [
        vacancy(month, published_at=at(f"2026-0{month}-15")) for month in (1, 2, 3)
    ]
    vacancy_rows += vacancies(
        [4], seniority_level="senior", published_at=at("2025-12-15")
    )
    links = {1: [3, 4], 2: [1], 3: [2], 4: [3, 10]}
    assert run(
        reports.dashboard_filter_options,
        "kind row_no option_code",
        links,
        vacancies=vacancy_rows,
    ) == [
        *[("period", 1, "2026-01"), ("period", 2, "2026-03")],
        *[
            ("role", 1, "ml_engineer"),
            ("role", 2, "data_analyst"),
            ("role", 3, "unused"),
        ],
        *[
            ("skill", 1, "git"),
            ("skill", 2, "github"),
            ("skill", 3, "python"),
            ("skill", 4, "sql"),
        ],
    ]


def test_leaderboard_returns_top_twelve_including_zero_and_negative_premiums(run):
    links = {1: range(10, 23), 2: [2], 3: [1, 3, 4]}
    salaries = {1: 100, 2: 200, 3: 300}
    columns = "row_no skill_slug salary_premium_abs salary_premium_pct"
    assert run(
        reports.premium_leaderboard,
        columns,
        links,
        salaries,
        vacancies=vacancies(salaries),
    ) == [
        *[
            (1, "git", 150, 1),
            (2, "github", 150, 1),
            (3, "sql", 150, 1),
            (4, "python", 0, 0),
        ],
        *[(row_no, f"s{row_no + 5}", -150, -0.6) for row_no in range(5, 13)],
    ]


def test_leading_skills_sorts_interns_first_and_assigns_six_tiles(run):
    vacancy_rows = (
        vacancies([1], seniority_level="intern")
        + vacancies([2, 3, 4])
        + vacancies([5], role_id=2)
    )
    links = {1: [1], 2: [1, *range(10, 23)], 3: [1], 5: [2]}
    assert run(
        reports.leading_skills,
        "row_no tile_no skill_slug share_pct",
        links,
        vacancies=vacancy_rows,
    ) == [
        *[(1, 1, "sql", 100), (2, 2, "sql", 66.67)],
        *[
            (row_no, row_no if row_no <= 6 else None, f"s{row_no + 7}", 33.33)
            for row_no in range(3, 13)
        ],
    ]


def test_vacancy_constraint_edge_cases(run):
    staged_rows = entries(
        {"country": "\t", "published_at": at("2026-03-20"), "vacancy_url": "http://"},
        {
            "country": " ",
            "published_at": at("2026-03-20 00:00:00.000001"),
            "vacancy_url": "HTTP://a.example",
        },
        {"role_code": "a\n", "role_group": "ML", "source_name": None},
        {
            "seniority_level": "Junior",
            "employment_type": "full time",
            "work_format": "",
            "source_name": "manual ",
        },
    )
    assert run(
        quality.audit_vacancy_constraints,
        "entry_id rule_name",
        staged_vacancies=staged_rows,
    ) == [
        *[(1, "country"), (1, "published_at"), (1, "vacancy_url")],
        *[(2, "not_null"), (2, "role_code"), (2, "role_group")],
        *[
            (3, "employment_type"),
            (3, "seniority_level"),
            (3, "source_name"),
            (3, "work_format"),
        ],
    ]


def test_detail_constraint_edge_cases(run):
    lineage = {"source_payload": "{}", "parser_version": "v1"}
    invalid_skill = {
        "skill_slug": "Я",
        "skill_name": "",
        "skill_category": " ",
        "is_required": True,
        "match_source": "ai",
    }
    staged_rows = entries(
        {
            "salary": pay(0, 0),
            "skill_list": [],
            "lineage": lineage | {"http_status": 599},
        },
        {
            "salary": pay(0, -0.01),
            "skill_list": [None],
            "lineage": lineage | {"http_status": 99},
        },
        {
            "salary": pay(None, None, gross_type=None),
            "skill_list": [invalid_skill] * 2,
            "lineage": {"http_status": 100},
        },
        {
            "salary": pay(
                None, 1, currency_code="rub", gross_type="", salary_period="week"
            )
        },
    )
    assert run(
        quality.audit_detail_constraints,
        "entry_id rule_name",
        staged_vacancies=staged_rows,
    ) == [
        *[
            (1, "http_status"),
            (1, "salary_negative"),
            (1, "salary_reversed"),
            (1, "skill_not_null"),
        ],
        *[
            (2, "lineage_not_null"),
            (2, "match_source"),
            (2, "salary_empty"),
            (2, "salary_not_null"),
        ],
        *[
            (2, "skill_category"),
            (2, "skill_slug"),
            (3, "currency_code"),
            (3, "gross_type"),
            (3, "salary_period"),
        ],
    ]


def test_exactly_720_hours_is_not_stale(run):
    vacancy_rows = [
        vacancy(1, collected_at=at("2026-01-31"), source_name="hh_ru", is_active=False),
        vacancy(2, collected_at=at("2026-01-01"), published_at=at("2025-12-31 23:30")),
        vacancy(3, collected_at=at("2025-12-31 23:59:59.999999")),
        vacancy(
            4,
            collected_at=at("2025-01-01 02:00"),
            published_at=at("2025-01-01"),
            is_active=False,
        ),
    ]
    columns = "source_name vacancy_count last_collected_at stale_active undated median_lag_hours max_lag_hours"
    assert run(quality.source_freshness, columns, vacancies=vacancy_rows) == [
        ("hh_ru", 1, at("2026-01-31"), 0, 1, None, None),
        ("manual", 3, at("2026-01-01"), 1, 1, 1.25, 2),
    ]


def test_salary_at_iqr_bound_is_not_an_outlier(run):
    at_bounds = [50, 200, 250, 300, 450]
    outside_bounds = [49.99, 200, 250, 300, 450.01]
    vacancy_rows = vacancies(range(5)) + vacancies(range(5, 10), role_id=2)
    actual = run(
        quality.salary_outliers,
        "vacancy_id q1 q3 side",
        salaries=enumerate(at_bounds + outside_bounds),
        vacancies=vacancy_rows,
    )
    assert actual == [(5, 200, 300, "low"), (9, 200, 300, "high")]


def test_no_premium_row_when_all_vacancies_with_salary_have_the_skill(run):
    vacancy_rows = [
        vacancy(month, seniority_level="lead", published_at=at(f"2026-0{month}-15"))
        for month in (1, 2, 3)
    ]
    links = {1: [1], 2: [1], 3: [2]}
    salaries = {1: 100, 2: 200}
    assert run(
        quality.mart_readiness,
        "check_name row_count status",
        links,
        salaries,
        vacancies=vacancy_rows,
    ) == [
        ("analytics_views", 5, "success"),
        ("database", 3, "success"),
        ("job_roles", 3, "success"),
        ("junior_roles_overview", 0, "warning"),
        ("sample_data", 2, "success"),
        ("skill_salary_premium", 0, "warning"),
        ("skills_trend_monthly", 3, "success"),
        ("top_skills_by_role", 2, "success"),
    ]


def test_subtotal_median_is_computed_from_individual_vacancies(run):
    vacancy_rows = (
        vacancies([1, 2])
        + vacancies([3, 4], work_format="remote")
        + vacancies([5], is_active=False)
    )
    columns = "rolled_up work_format vacancy_count salary_coverage median_salary_mid"
    actual = run(
        insights.market_overview_cube,
        columns,
        salaries={1: 10, 2: 20, 3: 90, 5: 1},
        vacancies=vacancy_rows,
    )
    by_format = [("remote", 2, 0.5, 90), ("unknown", 2, 1, 15)]
    subtotals = [("(all)", 4, 0.75, 20)]
    assert actual == [
        (rolled_up, *row)
        for rolled_up in range(16)
        for row in (subtotals if rolled_up % 2 else by_format)
    ]


def test_cities_with_same_name_are_grouped_by_country(run):
    vacancy_rows = (
        vacancies([1, 2], city="Brest")
        + vacancies([3], city="Brest", country="France")
        + vacancies([4])
    )
    columns = "country skill_rank skill_slug vacancy_share market_share"
    assert run(
        insights.top_skills_by_city,
        columns,
        {1: [1, 2], 3: [2], 4: [1]},
        vacancies=vacancy_rows,
    ) == [
        ("France", 1, "python", 1, 0.6667),
        ("Russia", 1, "sql", 0.5, 0.3333),
        ("Russia", 2, "python", 0.5, 0.6667),
    ]


def test_skill_momentum_handles_missing_month(run):
    vacancy_rows = [
        vacancy(n, published_at=at(f"2025-0{month}-01"))
        for n, month in enumerate([1, 1, 1, 2, 4])
    ]
    columns = "month_start vacancy_count vacancy_share rolling_share share_change"
    assert run(
        insights.skill_momentum, columns, {0: [1], 4: [1]}, vacancies=vacancy_rows
    ) == [
        (date(2025, 1, 1), 1, 0.3333, 0.3333, None),
        (date(2025, 2, 1), 0, 0, 0.25, -0.3333),
        (date(2025, 4, 1), 1, 1, 0.5, None),
    ]


def test_disclosure_gap_is_computed_from_rounded_shares(run):
    salary_rows = [
        salary(1, 5),
        salary(2, 5),
        salary(4, 5),
        salary(5, 5, currency_code="USD"),
    ]
    links = {
        vacancy_id: [1, 2] if vacancy_id <= 3 else [2] for vacancy_id in range(1, 7)
    }
    columns = "skill_slug coverage_with_skill coverage_without_skill coverage_gap"
    actual = run(
        insights.salary_disclosure_bias,
        columns,
        links,
        vacancies=vacancies(links),
        salary_info=salary_rows,
    )
    assert actual == [("sql", 0.6667, 0.3333, 0.3334)]


def test_employer_grouping_ignores_case_but_not_whitespace(run):
    vacancy_rows = [
        vacancy(1, company_name="Ёж", city="Brest"),
        vacancy(
            2, company_name="ЁЖ", city="Brest", country="France", seniority_level="lead"
        ),
        vacancy(3, company_name="ёж"),
        vacancy(4, company_name="ёж "),
    ]
    columns = "employer vacancy_count city_count entry_level_share median_salary_mid top_skill"
    assert run(
        insights.employer_profiles,
        columns,
        {1: [1], 2: [2]},
        {1: 1, 2: 2},
        vacancies=vacancy_rows,
    ) == [
        ("ёж", 3, 2, 0.6667, 1.5, "python"),
        ("ёж ", 1, 0, 1, None, None),
    ]


def test_lift_includes_vacancies_without_skills(run):
    links = {1: [1, 2], 2: [1], 3: [3]}
    columns = "skill_a skill_b together count_a count_b lift"
    actual = run(
        insights.skill_pair_affinity, columns, links, vacancies=vacancies(range(5))
    )
    assert actual == [("python", "sql", 1, 1, 2, 2.5)]


def test_skill_gap_ties_use_exact_arithmetic(run):
    vacancy_rows = vacancies(range(10)) + vacancies(range(10, 20), role_id=2)
    # The Python gap (0.3 - 0.1) equals the SQL gap (0.2 - 0), but the SQL gap is larger in floating point.
    links = {0: [2, 3], 10: [1, 2], 11: [1, 2], 12: [2]}
    cosine = pytest.approx(3 / math.sqrt(2 * 13))
    assert run(
        insights.role_similarity,
        "from_role similarity common_skills gap_skill",
        links,
        vacancies=vacancy_rows,
    ) == [
        ("data_analyst", cosine, 1, "python"),
        ("ml_engineer", cosine, 1, "git"),
    ]


def test_registration_commits_valid_write_and_rejects_invalid_write_atomically(run):
    rule_values = [
        ("role", "pilot", "Pilot", "data"),
        ("role", "pilot", "Aviator", "ml"),
        ("skill", "sql", "Sequel", "db"),
    ]
    rule_columns = ["kind", "code", "display_name", "category"]
    rules = [
        dict(zip(rule_columns, rule, strict=True)) | {"rule_id": n, "term": "x"}
        for n, rule in enumerate(rule_values)
    ]
    roles = [
        (None, "Nameless"),
        ("twin_a", "Twin"),
        ("twin_b", "Twin"),
        ("sound", "Sound"),
    ]
    staged_rows = entries(
        *({"role_code": code, "role_name": name} for code, name in roles)
    )
    columns = "write_name kind code broken_rules committed stored_name stored_category"
    assert run(
        store.register_roles_and_skills,
        columns,
        taxonomy_rules=rules,
        staged_vacancies=staged_rows,
    ) == [
        ("rules", "role", "pilot", "", True, "Pilot", "data"),
        ("rules", "skill", "sql", "", True, "SQL", None),
        ("staged", "role", "", "not_null,role_code", False, None, None),
        ("staged", "role", "sound", "", False, None, None),
        ("staged", "role", "twin_a", "role_name", False, None, None),
        ("staged", "role", "twin_b", "role_name", False, None, None),
    ]


@pytest.mark.parametrize(
    ("asked", "expected"),
    [
        ({"levels": ["junior"]}, [(1, True, 100, '{"a": 1}'), (2, False, None, None)]),
        (
            {"levels": ["lead"], "months": [], "skill_slug": "SQL"},
            [(4, False, None, None), (5, False, None, None)],
        ),
        ({"role_code": "pilot"}, []),
    ],
)
def test_drill_down_returns_matching_vacancies(run, asked, expected):
    vacancy_rows = [
        vacancy(1),
        vacancy(2),
        vacancy(3, is_active=False),
        vacancy(4, seniority_level="lead"),
    ]
    vacancy_rows.append(
        vacancy(5, seniority_level="lead", published_at=at("2025-12-31 23:59:59"))
    )
    tables = {
        "vacancies": vacancy_rows,
        "raw_source_metadata": [make_raw_row(1, {"a": 1})],
    }
    query = partial(reports.drill_down_to_vacancies, **asked)
    columns = "vacancy_id has_skill salary_mid source_payload"
    assert (
        run(
            query,
            columns,
            links={1: [1, 2], 2: [2], 4: [1]},
            salaries={1: 100},
            **tables,
        )
        == expected
    )
