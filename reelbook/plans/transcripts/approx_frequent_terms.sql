-- uses: transcript_terms
SELECT *, sum(n_uses) OVER (PARTITION BY outcome)::BIGINT AS n_total
FROM (SELECT outcome, term, sum(n_uses)::BIGINT AS n_uses FROM transcript_terms GROUP BY ALL)
QUALIFY n_uses >= n_total * 0.0015::DOUBLE
