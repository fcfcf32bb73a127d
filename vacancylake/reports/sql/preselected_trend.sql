FROM ${skills_trend_monthly}
WHERE seniority_level IN ('intern', 'junior')
  AND skill_slug IN (SELECT skill_slug FROM ${skill_options} WHERE row_no <= 3)
