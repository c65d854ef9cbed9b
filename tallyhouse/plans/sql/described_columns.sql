UNPIVOT (
    SELECT {'kind': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS '\0' FROM described
) ON COLUMNS(*)
