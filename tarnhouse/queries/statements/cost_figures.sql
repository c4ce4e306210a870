-- Cost figures per project. Where one is undefined it is null.
SELECT
    research_id,
    try_cast(try_divide(spend, staff) AS decimal(18,2)) AS spend_per_head,
    bigint(floor(spend * 0.001)) AS thousands,
    abs(spend) AS abs_spend,
    IF(spend > 0, log10(spend), NULL) AS log_spend,
    IF(public_share BETWEEN 0 AND 1, spend * public_share, NULL) AS public_spend,
    IF(staff >= 0, sqrt(staff), NULL) AS staff_root
FROM research
