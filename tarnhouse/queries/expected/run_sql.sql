SELECT lower(trim(discipline, ' ')) AS discipline, count(*) AS n_projects, sum(spend)::DECIMAL(28, 2) AS total_spend
FROM research JOIN firms USING (firm_id)
WHERE area = 'Pellin''s Reach' AND started_on >= DATE '2020-01-01'
GROUP BY 1
