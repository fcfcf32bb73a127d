"""Canonical values accepted by the store and the aliases that sources use for them."""

KNOWN_SOURCES = ("hh_ru", "habr_career", "superjob", "manual")

# Allowed values for the store's categorical columns.
ROLE_GROUPS = ("data", "analytics", "product", "ml")
SENIORITY_LEVELS = ("intern", "junior", "middle", "senior", "lead", "unknown")
EMPLOYMENT_TYPES = (
    "full_time",
    "part_time",
    "internship",
    "contract",
    "project",
    "unknown",
)
WORK_FORMATS = ("office", "remote", "hybrid", "unknown")
CURRENCIES = ("RUB", "USD", "EUR")
GROSS_TYPES = ("gross", "net", "unknown")
SALARY_PERIODS = ("month", "year", "project", "unknown")
MATCH_SOURCES = ("title", "description", "manual", "llm", "regex")
URL_PATTERN = "^https?://"

ENTRY_LEVELS = ("intern", "junior")

# Defaults for missing or unrecognized values.
UNKNOWN = "unknown"
DEFAULT_COUNTRY = "Russia"
DEFAULT_CURRENCY = "RUB"
DEFAULT_PERIOD = "month"

# Load metadata written to each vacancy's raw row.
PARSER_VERSION = "rule_based_v1"
HTTP_STATUS = 200

# The payload keys of each field, in order of preference.
FIELD_ALIASES = {
    "source_vacancy_id": ("source_vacancy_id", "vacancy_id", "id"),
    "title": ("title", "vacancy_title", "name"),
    "company_name": ("company_name", "company", "employer_name"),
    "description_text": ("description_text", "description", "body"),
    "role_hint": ("role", "role_name", "role_title"),
    "seniority_level": ("seniority_level", "seniority", "level"),
    "employment_type": ("employment_type", "employment"),
    "work_format": ("work_format", "format"),
    "city": ("city",),
    "country": ("country",),
    "location": ("location",),
    "vacancy_url": ("vacancy_url", "url", "source_url"),
    "published_at": ("published_at", "publication_time", "created_at"),
    "skills": ("skills", "key_skills", "skills_raw"),
    "salary_from": ("salary_from", "compensation_from"),
    "salary_to": ("salary_to", "compensation_to"),
    "currency_code": ("currency_code", "currency"),
    "gross_type": ("gross_type", "salary_type"),
    "salary_period": ("salary_period", "compensation_period"),
}
REQUIRED_FIELDS = ("source_vacancy_id", "title", "company_name")

# Canonical value -> lowercase aliases, matched against the whole field.
EMPLOYMENT_ALIASES = {
    "full_time": ("full_time", "full-time", "full time"),
    "part_time": ("part_time", "part-time", "part time"),
    "internship": ("internship", "intern"),
    "contract": ("contract", "freelance"),
    "project": ("project",),
}
CURRENCY_ALIASES = {"RUB": ("rub", "rur"), "USD": ("usd",), "EUR": ("eur",)}
GROSS_ALIASES = {"gross": ("gross", "before_tax"), "net": ("net", "after_tax")}
PERIOD_ALIASES = {
    "month": ("month", "monthly", "per_month"),
    "year": ("year", "yearly", "per_year"),
    "project": ("project",),
}

# Field -> (alias mapping, default for unrecognized values).
CODED_FIELDS = {
    "employment_type": (EMPLOYMENT_ALIASES, UNKNOWN),
    "currency_code": (CURRENCY_ALIASES, DEFAULT_CURRENCY),
    "gross_type": (GROSS_ALIASES, UNKNOWN),
    "salary_period": (PERIOD_ALIASES, DEFAULT_PERIOD),
}

# Work format -> substrings to match. The first matching format takes precedence.
WORK_FORMAT_HINTS = {
    "hybrid": ("hybrid",),
    "remote": ("remote",),
    "office": ("office", "onsite"),
}
