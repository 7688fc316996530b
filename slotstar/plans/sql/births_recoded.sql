-- The home label and the predictors of every birth.
SELECT birth_id, if(child_birth = 'first line child birth, at home', 'home', 'not_home') AS home,
       CASE WHEN parity > 1 THEN 'multi' WHEN parity <= 1 THEN 'primi' END AS pari,
       if(etnicity = 'Dutch', 'Dutch', 'Non_Dutch') AS etni, age_cat, urban,
       pari IS NOT NULL AND age_cat IS NOT NULL AND urban IS NOT NULL AS complete
FROM births
