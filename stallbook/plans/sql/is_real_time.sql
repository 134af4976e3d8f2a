-- An expression: whether the text in field is a real time written as yyyy-MM-dd HH:mm:ss.
coalesce(
    regexp_full_match(field, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND field >= '0001'
    AND strftime(try_cast(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field,
    false
)
