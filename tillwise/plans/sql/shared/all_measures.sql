lhs_freq / n AS antecedent_support, rhs_freq / n AS consequent_support, support, confidence, lift,
    1::DOUBLE AS representativity,
    support - antecedent_support * consequent_support AS leverage,
    if(confidence = 1, 'inf'::DOUBLE, (1 - consequent_support) / (1 - confidence)) AS conviction,
    coalesce(leverage / nullif(
        greatest(support * (1 - antecedent_support), antecedent_support * (consequent_support - support)), 0
    ), 0) AS zhangs_metric,
    support / (antecedent_support + consequent_support - support) AS jaccard,
    (confidence - consequent_support)
        / if(confidence > consequent_support, 1 - consequent_support, consequent_support) AS certainty,
    (confidence + support / consequent_support) / 2 AS kulczynski
