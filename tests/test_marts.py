"""Tests for the marts and their slices on a small dataset with hand-calculated expected results."""

from datetime import date

import pytest

from tests.tables import (
    assert_same_rows,
    at,
    link,
    role,
    rows_of,
    salary,
    skill,
    store_tables,
    vacancy,
)
from vacancylake import marts
from vacancylake.reports import slices
from vacancylake.reports.slices import Selection
from vacancylake.sources.tables import StoreTables

ROLES = [
    "data_scientist",
    "product_analyst",
    "data_analyst",
    "intern_analyst",
    "ml_engineer",
]
SKILLS = {
    "python": "Python",
    "sql": "SQL",
    "postgresql": "PostgreSQL",
    "pandas": "pandas",
    "numpy": "NumPy",
    "scikit-learn": "scikit-learn",
    "a_b_testing": "A/B testing",
    "machine_learning": "Machine Learning",
    "bi": "BI / Visualization",
    "git": "Git",
    "tableau": "Tableau",
}

# Role, seniority level, salary range in thousands, required skills and optional skills.
MARKET = [
    ("data_scientist", "junior", (120, 180), "pandas python scikit-learn sql", ""),
    (
        "data_scientist",
        "junior",
        (140, 190),
        "pandas postgresql python scikit-learn sql",
        "machine_learning",
    ),
    (
        "data_scientist",
        "junior",
        (130, 175),
        "machine_learning numpy python scikit-learn",
        "",
    ),
    ("product_analyst", "middle", (180, 260), "a_b_testing sql", "postgresql"),
    ("product_analyst", "unknown", None, "a_b_testing bi sql", ""),
    ("data_analyst", "junior", (90, 130), "pandas sql", "python tableau"),
    ("data_analyst", "intern", (70, 90), "bi pandas postgresql sql", ""),
    ("intern_analyst", "intern", None, "sql", "python"),
    (
        "ml_engineer",
        "unknown",
        (180, 240),
        "git machine_learning python scikit-learn",
        "",
    ),
]

JUNIOR_DATA_SCIENTISTS = Selection("data_scientist", ["junior"])


@pytest.fixture(scope="module")
def market(spark):
    rows = {"vacancies": [], "salary_info": [], "vacancy_skills": []}
    for vacancy_id, (code, level, pay_range, required, optional) in enumerate(MARKET):
        rows["vacancies"].append(
            vacancy(vacancy_id, role_id=ROLES.index(code), seniority_level=level)
        )
        rows["salary_info"] += (
            [salary(vacancy_id, pay_range[0] * 1000, pay_range[1] * 1000)]
            if pay_range
            else []
        )
        rows["vacancy_skills"] += [
            link(vacancy_id, list(SKILLS).index(slug), slug in required.split())
            for slug in f"{required} {optional}".split()
        ]
    roles = [role(role_id, code) for role_id, code in enumerate(ROLES)]
    skills = [
        skill(skill_id, *slug_and_name)
        for skill_id, slug_and_name in enumerate(SKILLS.items())
    ]
    return store_tables(spark, job_roles=roles, skills=skills, **rows)


def values(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def make_single_cohort_store(spark, **tables):
    return store_tables(
        spark, job_roles=[role(1, "data_analyst")], skills=[skill(1, "sql")], **tables
    )


def test_ranking_breaks_ties_by_name_in_code_point_order(market):
    assert values(
        slices.top_skills(market, JUNIOR_DATA_SCIENTISTS),
        "skill_rank",
        "skill_name",
        "vacancy_share",
    ) == [
        (1, "Python", 1.0),
        (2, "scikit-learn", 1.0),
        (3, "Machine Learning", 0.6667),
        (4, "SQL", 0.6667),
        (5, "pandas", 0.6667),
        (6, "NumPy", 0.3333),
        (7, "PostgreSQL", 0.3333),
    ]
    assert [mart(market).count() for mart in marts.DEMAND_MARTS.values()] == [
        27,
        27,
        27,
    ]


def test_role_filter_does_not_change_role_share_of_skill(market):
    assert values(
        slices.skill_spread(market, JUNIOR_DATA_SCIENTISTS),
        "skill_name",
        "role_share_of_skill",
        "required_share",
    ) == [
        ("Machine Learning", 1.0, 0.5),
        ("NumPy", 1.0, 1.0),
        ("PostgreSQL", 1.0, 1.0),
        ("Python", 0.75, 1.0),
        ("SQL", 0.6667, 1.0),
        ("pandas", 0.6667, 1.0),
        ("scikit-learn", 1.0, 1.0),
    ]


def test_entry_level_overview(market):
    assert values(
        slices.entry_level_cohorts(market).drop("row_no", "role_name"), "*"
    ) == [
        ("data_analyst", "intern", 1, 1, 1.0, 80_000, 80_000),
        ("intern_analyst", "intern", 1, 0, 0.0, None, None),
        ("data_scientist", "junior", 3, 3, 1.0, 152_500, 155_833.33),
        ("data_analyst", "junior", 1, 1, 1.0, 110_000, 110_000),
    ]


def test_salary_premium_excludes_skills_present_in_every_vacancy(market):
    assert values(
        slices.salary_premiums(market), "skill_name", *marts.pay.PREMIUM_MEASURES
    ) == [
        ("PostgreSQL", 1, 2, 165_000, 151_250, 13_750, 0.0909),
        ("Machine Learning", 2, 1, 158_750, 150_000, 8_750, 0.0583),
        ("SQL", 2, 1, 157_500, 152_500, 5_000, 0.0328),
        ("pandas", 2, 1, 157_500, 152_500, 5_000, 0.0328),
        ("NumPy", 1, 2, 152_500, 157_500, -5_000, -0.0317),
    ]


def test_share_includes_vacancies_without_skills_and_excludes_inactive(spark):
    vacancies = [
        vacancy(vacancy_id, is_active=vacancy_id < 32) for vacancy_id in range(40)
    ]
    tables = make_single_cohort_store(
        spark, vacancies=vacancies, vacancy_skills=[link(0, 1), link(39, 1)]
    )
    assert values(marts.top_skills(tables), "vacancy_count", "vacancy_share") == [
        (1, 0.0313)
    ]


def test_missing_published_at_falls_back_to_collection_month(spark):
    vacancies = [vacancy(1), vacancy(2, published_at=at("2026-01-31T23:59"))]
    tables = make_single_cohort_store(
        spark, vacancies=vacancies, vacancy_skills=[link(1, 1), link(2, 1)]
    )
    assert values(slices.skill_trends(tables), "month_start") == [
        (date(2026, 1, 1),),
        (date(2026, 3, 1),),
    ]


def test_premium_percentage_is_null_when_baseline_is_zero(spark):
    salaries = [
        salary(1, 10.01),
        salary(2, 10.02),
        salary(3, 0),
        salary(4, 99, currency_code="USD"),
    ]
    tables = make_single_cohort_store(
        spark,
        vacancies=map(vacancy, range(1, 5)),
        salary_info=salaries,
        vacancy_skills=[link(1, 1), link(2, 1)],
    )
    assert values(marts.salary_premium(tables), *marts.pay.PREMIUM_MEASURES) == [
        (2, 1, 10.015, 0, 10.02, None)
    ]


@pytest.mark.parametrize("name", marts.MARTS)
def test_filter_pushdown_matches_filtering_full_mart(spark, awkward_dir, name):
    filters = {
        "role_code": ["data_analyst"],
        "seniority_level": ["junior"],
        "skill_slug": ["python", "go"],
        "month_start": [date(2025, 12, 1)],
    }
    tables = StoreTables.in_folder(spark, awkward_dir)
    mart = marts.MARTS[name]
    expected = [
        row
        for row in rows_of(mart(tables))
        if all(row[key] in filters[key] for key in filters.keys() & row)
    ]
    selection = Selection("data_analyst", ["junior"], ["python", "go"], "2025-12")
    assert expected
    assert_same_rows(selection.rows_of(mart, tables), expected)


def test_empty_filters_match_all_rows_and_unknown_values_match_none(market):
    assert (
        slices.top_skills(market, Selection("", [], None, ""), rank_limit=30).count()
        == 27
    )
    assert slices.top_skills(market, rank_limit=1).count() == 7
    assert slices.skill_trends(market, Selection("Data_Scientist")).isEmpty()


def test_invalid_arguments_raise_errors(market):
    for rank_limit in (0, 31):
        with pytest.raises(ValueError, match="rank_limit"):
            slices.top_skills(market, rank_limit=rank_limit)
    with pytest.raises(TypeError):
        Selection(levels="junior")
    with pytest.raises(ValueError):
        slices.skill_trends(market, Selection(period="March"))
