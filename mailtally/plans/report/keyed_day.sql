-- A report row's day; null unless its date and title are well formed.
CASE
    WHEN title IN ('Active on Site', 'Viewed Product')
        AND regexp_full_match(date, '\d\d-\d\d-\d{4}')
        AND date NOT LIKE '%0000'
        THEN try_strptime(date, '%m-%d-%Y')::DATE
END
