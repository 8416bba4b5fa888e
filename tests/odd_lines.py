"""Synthetic raw input lines for tests, many of them deliberately malformed."""

TEXT_LINES = {
    "ratings": [
        "1,1,3,10",
        "userId,movieId,rating,timestamp",
        "1,1,5,10",
        "1,1,2,11",
        "",
        "   ",
        "\t",
        ",,,",
        "1,2,3",
        '"2"," 3 ","4.5","12"',
        "+3,-4,.5,0013,extra",
        "3.7,1,4,1",
        "1e2,1,4,1",
        "x,1,4,12",
        "٣,1,4,1",
        "\t4,1,4,1",
        "2,1,NaN,13",
        "2,1,Infinity,13",
        "2,1,4d,13",
        "2,1,1e999,13",
        "2,1,0x10,13",
        "5,1,-1,1",
        "5,2,4.,1",
        "9223372036854775807,1,4,1",
        "9223372036854775808,1,4,1",
        "#6,1,4,1",
    ],
    "movies": [
        "movieId,title,genres",
        '1,"A ""B"", C",x',
        "2,Back\\slash,",
        '3,"Ends with \\",Drama',
        "4,,Drama",
        '5,"",x',
        " 6 , Padded , Drama ",
        "7,Café 映画",
        "8,Same,A",
        "8,Same,B",
        "8,Same",
        "8,Earlier,Z",
        "x,Bad Id,y",
        "9,a,b,c,d",
        '10,"""",""""',
        "11, ,",
        "movieId,title,genres",
        "12,Red Storm of the Night (1999),Sci-Fi|Drama",
        "13,The,",
        '14,"Wide, ""Very"" Wide",Drama' + ",x" * 25_000,
        '15,"' + 'Long, ""Very"" Long ' * 2_000 + '"',
    ],
    "tags": [
        "userId,movieId,tag,timestamp",
        "1,1,a,1",
        "1,1,a,1",
        '1,1,"x, ""y""",2',
        "1,1,,3",
        "1,1, \t,3",
        "1,1,b",
    ],
    "events": [
        '{"user_id": 1, "movie_id": 2, "rating": 3, "timestamp": 4}',
        '{"user_id": 1, "movie_id": 2, "rating": 3, "timestamp": 4}',
        ' {"timestamp": -4, "extra": {"user_id": 9}, "rating": 1e0, "user_id": 2} ',
        '{"user_id": 3, "movie_id": 2.0, "rating": "4", "timestamp": "5"}',
        '{"movie_id": {"a": [1]}, "rating": [4], "timestamp": true, "user_id": 4}',
        '{"rating": "NaN", "movie_id": 9223372036854775808, "user_id": 9223372036854775807, "timestamp": null}',
        '{"user_id": 5, "drop_no": "first", "Rating": 4, "ts": 1}',
        '{"user_id": 9223372036854775808}',
        '{"user_id": "6"}',
        '{"user_id": 6.0}',
        '{"USER_ID": 6}',
        "{}",
        "",
        "ping",
        '{"user_id": 7, "movie_id": 20',
        '{"user_id": 7, "client": {"app": 1}',
        '{"user_id": 7} trailing',
        "7",
        "null",
        '[{"user_id": 7}]',
        '{"user_id": 7}{"user_id": 8}',
        '{"user_id": 7}, {"user_id": 8}',
        "{'user_id': 7}",
        '{"user_id": 07}',
        '{"user_id": 7, "note": \'quoted\'}',
        '{"user_id": 7}] {}',
    ],
    "other": ["1,1,1,1"],
}

DAT_LINES = {
    "ratings": [
        "1::2::3::4",
        "1::2::3::4",
        "",
        " ",
        "::",
        "::::::",
        "::::::::",
        " 1 ::x::NaN",
        "1::2::3::4::5",
        "1:::2",
    ],
    "movies": [
        "1::Café: Deux (1999)::Drama",
        '2::"Quoted", Too::A|B',
        '3::"::"',
        "4::Back\\::\\",
        "#5::Hash::\x85\xa0ÿ",
        "movieId::title::genres",
        '6::""::null',
        "7::Carriage\rReturn::x",
        "8::\ttab\t:: ",
    ],
    "users": [
        "1::F::25::16::01234",
        "1::F::25::16::01234",
        " 2 :: M ::+18::-1::90387-0163",
        "x::::?::3.0",
        "::",
        "3::M::2147483648::2147483647:: ",
        "4::F::1::1::1::extra",
        "",
    ],
    "other": ["1::2"],
}
