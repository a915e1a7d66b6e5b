-- 32 hexadecimal digits as an IPv6 address, its first longest run of zero groups left out.
list_transform(
    [':' || array_to_string(
        list_transform(
            regexp_extract_all($value, '....'), lambda g: printf('%x', ('0x' || g)::INT)
        ),
        ':'
    ) || ':'],
    lambda padded: regexp_replace(
        regexp_replace(
            padded,
            repeat(':0', coalesce(
                list_max(
                    list_filter(range(2, 9), lambda n: contains(padded, repeat(':0', n) || ':'))
                ),
                9
            )) || ':',
            '::'
        ),
        '^:\b|\b:$', '', 'g'
    )
)[1]
