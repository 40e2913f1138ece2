CASE WHEN isfinite($1::DOUBLE) THEN $1::DOUBLE END
