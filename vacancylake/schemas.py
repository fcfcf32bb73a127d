"""Explicit schemas for the store tables and input tables. Schemas are never inferred."""

VACANCY_KEY = ["source_name", "source_vacancy_id"]

# Sort key for feed records; the latest record for each vacancy takes precedence.
LOAD_ORDER = ["collected_at", "record_id"]

# Posting attributes, named consistently across records, staged entries and the store.
POSTING_COLUMNS = [
    "title",
    "company_name",
    "city",
    "country",
    "seniority_level",
    "employment_type",
    "work_format",
    "description_text",
    "vacancy_url",
    "published_at",
    "collected_at",
]
SALARY_COLUMNS = [
    "salary_from",
    "salary_to",
    "currency_code",
    "gross_type",
    "salary_period",
]

MONEY = "decimal(12,2)"

_POSTING_DDL = """
    title string, company_name string, city string, country string, seniority_level string,
    employment_type string, work_format string, description_text string, vacancy_url string,
    published_at timestamp, collected_at timestamp"""

_SALARY_DDL = f"""
    salary_from {MONEY}, salary_to {MONEY}, currency_code string, gross_type string,
    salary_period string, salary_comment string"""

STORE_SCHEMAS = {
    "job_roles": "id bigint, role_code string, role_name string, role_group string, created_at timestamp",
    "skills": """
        id bigint, skill_name string, skill_slug string, skill_category string, is_active boolean,
        created_at timestamp""",
    "vacancies": f"""
        id bigint, source_name string, source_vacancy_id string, role_id bigint, {_POSTING_DDL},
        is_active boolean, created_at timestamp, updated_at timestamp""",
    "salary_info": f"vacancy_id bigint, {_SALARY_DDL}, created_at timestamp",
    "vacancy_skills": """
        vacancy_id bigint, skill_id bigint, is_required boolean, match_source string,
        created_at timestamp""",
    "raw_source_metadata": """
        id bigint, vacancy_id bigint, source_name string, source_url string, source_payload string,
        parser_version string, http_status int, checksum string, collected_at timestamp,
        created_at timestamp""",
}

# The vacancy ID column of each of the four large tables.
VACANCY_ID_COLUMNS = {
    "vacancies": "id",
    "salary_info": "vacancy_id",
    "vacancy_skills": "vacancy_id",
    "raw_source_metadata": "vacancy_id",
}

# Extra columns in a compacted store that speed up selective reads and searches.
DERIVED_COLUMNS = {
    "vacancies": {"month_start": "date"},
    "raw_source_metadata": {"payload": "variant", "unparsed_payload": "string"},
}

INPUT_SCHEMAS = {
    "source_records": """
        record_id bigint, batch_id bigint, record_no bigint, source_name string,
        collected_at timestamp, payload string""",
    "source_files": """
        file_id bigint, file_name string, source_name string, collected_at timestamp, file_text string""",
    "bulk_files": "piece_id bigint, file_id bigint, source_name string, collected_at timestamp, piece_text string",
    "staged_vacancies": f"""
        entry_id bigint, source_name string, source_vacancy_id string,
        role_code string, role_name string, role_group string, {_POSTING_DDL},
        salary struct<{_SALARY_DDL}>,
        skill_list array<struct<
            skill_slug string, skill_name string, skill_category string, is_required boolean,
            match_source string>>,
        lineage struct<source_payload string, parser_version string, http_status int>""",
    "taxonomy_rules": """
        rule_id bigint, kind string, code string, display_name string, category string, term string,
        later_term string""",
}

SCHEMAS = STORE_SCHEMAS | INPUT_SCHEMAS
