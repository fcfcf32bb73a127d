"""The five analytical marts. Each is a lazy DataFrame over the open vacancies in one snapshot of the store."""

from vacancylake.marts.demand import monthly_trend, skill_distribution, top_skills
from vacancylake.marts.pay import entry_level_overview, salary_premium

# The names under which the marts are published and exposed to SQL.
DEMAND_MARTS = {
    "top_skills_by_role": top_skills,
    "skills_trend_monthly": monthly_trend,
    "role_skill_distribution": skill_distribution,
}
SALARY_MARTS = {
    "junior_roles_overview": entry_level_overview,
    "skill_salary_premium": salary_premium,
}
MARTS = DEMAND_MARTS | SALARY_MARTS
