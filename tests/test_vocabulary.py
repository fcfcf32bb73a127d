"""Test the built-in field aliases and search terms against independently hard-coded values."""

from vacancylake.taxonomy import DEFAULT_TAXONOMY
from vacancylake.vocabulary import FIELD_ALIASES


def format_terms(terms):
    return ", ".join(
        sorted(term if isinstance(term, str) else " ... ".join(term) for term in terms)
    )


def test_field_aliases_in_priority_order():
    aliases_with_field_name_first = [
        "source_vacancy_id vacancy_id id",
        "title vacancy_title name",
        "company_name company employer_name",
        "description_text description body",
        "seniority_level seniority level",
        "employment_type employment",
        "work_format format",
        "vacancy_url url source_url",
        "skills key_skills skills_raw",
        "published_at publication_time created_at",
        "salary_from compensation_from",
        "salary_to compensation_to",
        "currency_code currency",
        "gross_type salary_type",
        "salary_period compensation_period",
        "city",
        "country",
        "location",
    ]
    expected = {keys.split()[0]: keys for keys in aliases_with_field_name_first} | {
        "role_hint": "role role_name role_title"
    }
    assert {name: " ".join(keys) for name, keys in FIELD_ALIASES.items()} == expected


def test_role_and_level_terms_in_priority_order():
    assert [
        (role.code, format_terms(role.terms)) for role in DEFAULT_TAXONOMY.roles
    ] == [
        ("product_analyst", "analyst ... product, product ... analyst"),
        ("ml_engineer", "machine learning engineer, ml engineer"),
        ("data_scientist", "data scientist, scientist ... data"),
        ("data_analyst", "analyst ... data, data analyst"),
    ]
    assert [
        (level, format_terms(terms)) for level, terms in DEFAULT_TAXONOMY.levels.items()
    ] == [
        ("intern", "intern, stajer, stazher, trainee"),
        ("junior", "jr, junior"),
        ("middle", "mid, middle"),
        ("senior", "senior, sr"),
        ("lead", "lead, principal"),
    ]


def test_skill_terms():
    assert {
        skill.code: format_terms(skill.terms) for skill in DEFAULT_TAXONOMY.skills
    } == {
        **{name: name for name in ("python", "sql", "pandas", "numpy")},
        "postgresql": "postgres, postgresql",
        "git": "git, github",
        "scikit-learn": "scikit learn, scikit-learn, sklearn",
        "machine_learning": "machine learning, ml",
        "bi": "bi, dashboard, dashboards, tableau, visualisation, visualization",
        "a_b_testing": "a / b testing, a /b testing, a/ b testing, a/b testing, ab test, ab testing, "
        "experiment analysis, experimentation",
    }
