-- An expression: recipient_name without case, punctuation, final legal suffix and extra spaces.
trim(
    regexp_replace(
        regexp_replace(
            regexp_replace(upper(replace(recipient_name, 'ß', 'SS')), '[.,]', '', 'g'),
            '(^|[^\pL\p{Nd}_])(INC|LLC|CORP|CORPORATION|CO|LTD|LP|LLP|PC|PA)[\s\v]*\z', '\1'),
        '[\s\v]+', ' ', 'g'),
    ' ')
