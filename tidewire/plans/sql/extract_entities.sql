SELECT id,
       list_sort(list_distinct(regexp_extract_all(concat_ws(chr(10), title, description),
                                                  '\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+){1,3}')))
         AS entities
FROM hot_articles
