-- Text restored from UTF-8 that was misread as Windows-1252. The list gives the code points of bytes 128 to 159.
coalesce(try(decode(unhex(array_to_string([
    CASE WHEN unicode(c) < 128 OR unicode(c) BETWEEN 160 AND 255 THEN printf('%02x', unicode(c))
    ELSE coalesce(printf('%02x', 127 + list_position([
        8364, 129, 8218, 402, 8222, 8230, 8224, 8225, 710, 8240, 352, 8249, 338, 141, 381, 143,
        144, 8216, 8217, 8220, 8221, 8226, 8211, 8212, 732, 8482, 353, 8250, 339, 157, 382, 376
    ], unicode(c))), 'ff') END
    FOR c IN regexp_extract_all($1, '(?s).')
], '')))), $1)
