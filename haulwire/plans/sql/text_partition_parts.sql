SELECT input_seq,
       CASE WHEN id IS NOT NULL
            THEN [split_part(id, '-', 1), regexp_extract(id, '-'), regexp_extract(id, '(?s)-(.*)', 1)] END AS id_parts,
       if(contains(object_key, '/'), [regexp_extract(object_key, '(?s)(.*)/', 1), split_part(object_key, '/', -1)],
          [object_key]) AS folder_and_name,
       if(lines[-1] = '', list_resize(lines, len(lines) - 1), lines) AS remark_lines,
       upper(record_type[1]) || lower(record_type[2:]) AS side
FROM (SELECT *, regexp_split_to_array(remarks, '\r\n|[\n-\r\x85\x{2028}\x{2029}]') AS lines FROM diff_feed)
