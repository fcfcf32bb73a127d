SELECT id AS vacancy_id, role_code, seniority_level, (cents * 0.01)::DECIMAL(12, 2) AS salary_mid,
       low / 100 AS q1, high / 100 AS q3, CASE WHEN cents < low THEN 'low' ELSE 'high' END AS side
FROM ${open_vacancies}
NATURAL JOIN (
    SELECT role_code, seniority_level, quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.75) AS high
    FROM ${open_vacancies} GROUP BY ALL
)
WHERE cents NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
