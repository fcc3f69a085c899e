-- An expression: part as a percentage of whole to two places, halves away from zero, in integers.
(sign(part) * sign(whole) * (
    ((abs(part)::DECIMAL(38, 2) * 2000000)::HUGEINT + (abs(whole)::DECIMAL(38, 2) * 100)::HUGEINT)
    // nullif((abs(whole)::DECIMAL(38, 2) * 200)::HUGEINT, 0)
))::DOUBLE / 100
