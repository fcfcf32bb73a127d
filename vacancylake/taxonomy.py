"""The roles, levels and skills that normalization recognizes.

A `Taxonomy` is compiled into column expressions, which works well for a few dozen terms. Larger
dictionaries are stored as a table and matched with a join: see `operators.rule_matching`.
"""

from dataclasses import dataclass

# A phrase matched on word boundaries, or a pair of phrases that must occur in order.
Term = str | tuple[str, str]


@dataclass(frozen=True)
class Concept:
    """A role or skill and the search terms used to match it in text."""

    code: str
    name: str
    category: str
    terms: tuple[Term, ...] = ()


@dataclass(frozen=True, eq=False)
class Taxonomy:
    """Classification rules. A record gets the first matching role and level, and all matching skills."""

    roles: tuple[Concept, ...]
    fallback_role: Concept
    levels: dict[str, tuple[Term, ...]]
    skills: tuple[Concept, ...]


# The standard codes, display names, categories and search terms.
DEFAULT_TAXONOMY = Taxonomy(
    roles=(
        Concept(
            "product_analyst",
            "Product Analyst",
            "product",
            (("product", "analyst"), ("analyst", "product")),
        ),
        Concept(
            "ml_engineer",
            "ML Engineer",
            "ml",
            ("ml engineer", "machine learning engineer"),
        ),
        Concept(
            "data_scientist",
            "Data Scientist",
            "data",
            ("data scientist", ("scientist", "data")),
        ),
        Concept(
            "data_analyst",
            "Data Analyst",
            "analytics",
            ("data analyst", ("analyst", "data")),
        ),
    ),
    fallback_role=Concept("other_data_role", "Other Data Role", "data"),
    levels={
        "intern": ("intern", "trainee", "stajer", "stazher"),
        "junior": ("junior", "jr"),
        "middle": ("middle", "mid"),
        "senior": ("senior", "sr"),
        "lead": ("lead", "principal"),
    },
    skills=(
        Concept("python", "Python", "programming", ("python",)),
        Concept("sql", "SQL", "database", ("sql",)),
        Concept("postgresql", "PostgreSQL", "database", ("postgres", "postgresql")),
        Concept("pandas", "pandas", "analytics", ("pandas",)),
        Concept("numpy", "NumPy", "analytics", ("numpy",)),
        Concept(
            "scikit-learn",
            "scikit-learn",
            "ml",
            ("scikit-learn", "scikit learn", "sklearn"),
        ),
        Concept(
            "a_b_testing",
            "A/B testing",
            "product_analytics",
            (
                "a/b testing",
                "a /b testing",
                "a/ b testing",
                "a / b testing",
                "ab test",
                "ab testing",
                "experimentation",
                "experiment analysis",
            ),
        ),
        Concept(
            "machine_learning", "Machine Learning", "ml", ("machine learning", "ml")
        ),
        Concept(
            "bi",
            "BI / Visualization",
            "bi",
            (
                "visualization",
                "visualisation",
                "dashboard",
                "dashboards",
                "tableau",
                "bi",
            ),
        ),
        Concept("git", "Git", "tooling", ("git", "github")),
    ),
)
