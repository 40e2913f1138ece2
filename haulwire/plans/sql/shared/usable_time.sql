CASE WHEN $1 <> '1900-01-01 00:00:00.000' THEN {{time $1}} END
