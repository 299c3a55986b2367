CASE WHEN regexp_full_match(replace(trim(persona_natural, ' '), '.', ''),
                            '[+-]?([0-9]+,?[0-9]*|,[0-9]+)')
     THEN TRY_CAST(replace(replace(trim(persona_natural, ' '), '.', ''), ',', '.')
                   AS DECIMAL(24, 2)) END
