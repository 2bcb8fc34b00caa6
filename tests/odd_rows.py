"""Edge-case rows for every source table.

All data is synthetic, including the deliberately malformed CSV lines.
"""

from datetime import date, datetime

from cohortlens.sources.schemas import SCHEMAS

INT_MAX = 2**31 - 1
NIGHT_TIMESTAMP = datetime(2014, 10, 20, 2, 30, 0, 123456)

COURSE = ("ODD1", "2014J")
BLANK_ENROLMENT = (*COURSE, 1)
HIGH_ACTIVITY_ENROLMENT = (*COURSE, 2)
ISOLATED_ENROLMENT_KEY = ("Ödd 😀", "2014B", -3)
UNLISTED_ENROLMENT_KEY = (*COURSE, 2**62)

CLICK_HEADER = "code_module,code_presentation,id_student,id_site,date,sum_click"
INFO_HEADER = ",".join(SCHEMAS["student_info"])

# Click CSV lines, each paired with its expected load status.
CLICK_LINES = [
    ("A,2015J,1,2,3,4", "loaded"),
    ("A,2015J,1,2,3,4", "loaded"),
    ("A,2015J,1,2,-3,4\r", "loaded"),
    ('"A, ""b""","2015J","1","2","3","4"', "loaded"),
    (" A ,2015J,-9223372036854775808,00000000000000000000007,-0,2147483647", "loaded"),
    ("", "bad_shape"),
    ("A,2015J,1,2,3", "bad_shape"),
    ("A,2015J,1,2,3,4,", "bad_shape"),
    ('A"b,2015J,1,2,3,4', "bad_shape"),
    ('"A"b,2015J,1,2,3,4', "bad_shape"),
    ('"A,2015J,1,2,3,4', "bad_shape"),
    (' "A",2015J,1,2,3,4', "bad_shape"),
    ('"x""y",' * 20_000, "bad_shape"),
    ('"' + '""' * 50_000, "bad_shape"),
    (CLICK_HEADER, "bad_value"),
    (",2015J,1,2,3,4", "bad_value"),
    ('A,"",1,2,3,4', "bad_value"),
    ("A,2015J,1,2,3,", "bad_value"),
    ("A,2015J,+1,2,3,4", "bad_value"),
    ("A,2015J, 1,2,3,4", "bad_value"),
    ("A,2015J,1,2,3.0,4", "bad_value"),
    ("A,2015J,1,2,٣,4", "bad_value"),
    ("A,2015J,1,2,3,4\n", "bad_value"),
    ("A,2015J,1,2,3,4\r\r", "bad_value"),
    ("A,2015J,1,2,3,2147483648", "bad_value"),
    ("A,2015J,9223372036854775808,2,3,4", "bad_value"),
]

EDGE_CASE_STRINGS = [
    "",
    " ",
    "  padded\t",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends\r\n",
    "\r",
    'say "hi", twice ""',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "#hash",
    "null",
    "nul\x00byte",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked 😀",
]


def build_export_rows(file_name, *lines, start=1):
    """Convert a file's lines to export table rows of (file name, line number, text)."""
    return [(file_name, line_no, text) for line_no, text in enumerate(lines, start)]


EDGE_CASE_ROWS = {
    "courses": [
        (*COURSE, None, date(2014, 10, 1)),
        (*ISOLATED_ENROLMENT_KEY[:2], 200, None),
    ],
    "assessments": [
        (-1, *COURSE, "TMA", 10, float("inf")),
        (-2, *COURSE, "tma", None, 0.1 + 0.2),
        (-3, *ISOLATED_ENROLMENT_KEY[:2], None, 5, 1e-300),
    ],
    "vle": [
        (-1, *COURSE, "forum"),
        (-1, *COURSE, "Forum"),
        (-1, None, None, None),
        (-2, *COURSE, None),
        (-3, *COURSE, "\N{FULLWIDTH LATIN SMALL LETTER Z}"),
        (-3, *COURSE, "😀"),
        (-4, *COURSE, "😀"),
        *[(-5, *COURSE, "", None, None, text) for text in EDGE_CASE_STRINGS],
    ],
    "student_info": [
        BLANK_ENROLMENT,
        (
            *HIGH_ACTIVITY_ENROLMENT,
            "m",
            "",
            "HE Qualification ",
            " +20 -30",
            "55<=",
            0,
            60,
            "y",
            "Pass",
        ),
        (
            *ISOLATED_ENROLMENT_KEY,
            "M",
            "a,b",
            "No Formal quals",
            "1234567890-",
            "35-55",
            9,
            0,
            "Y",
            "Fail",
        ),
        (
            "ODD1",
            "2013J",
            2,
            "F",
            None,
            None,
            "-10",
            None,
            None,
            None,
            None,
            "Distinction",
        ),
        ("ODD1", "2013B", 4, "F", None, None, "\t5-", None, 1, 30, None, "withdrawn"),
    ],
    "student_registration": [
        (*BLANK_ENROLMENT, -30),
        (*HIGH_ACTIVITY_ENROLMENT, -31, 5),
        (*ISOLATED_ENROLMENT_KEY, 7),
        UNLISTED_ENROLMENT_KEY,
    ],
    "student_assessment": [
        (-1, 2, 42, 0, float("nan"), NIGHT_TIMESTAMP),
        (-1, 2, 43, 0, 10.0, NIGHT_TIMESTAMP),
        (-1, 2, None, None, 20.0, NIGHT_TIMESTAMP),
        (-2, 2, 0, 0, 70.0, NIGHT_TIMESTAMP),
        (-2, 2, 0, 0, 70.0, NIGHT_TIMESTAMP),
        (-2, 1, -8, 1, None, NIGHT_TIMESTAMP),
        (-3, -3, -1, 1, 55.5, NIGHT_TIMESTAMP),
        (-99, 2, 3, 0, 1.0, NIGHT_TIMESTAMP),
    ],
    "student_vle": [
        *[
            (*HIGH_ACTIVITY_ENROLMENT, -1, day, 2, NIGHT_TIMESTAMP)
            for day in (-1, 0, 0, 6, 41, 42, 43, 272, 273)
        ],
        *[
            (*HIGH_ACTIVITY_ENROLMENT, site_id, 8, 1, NIGHT_TIMESTAMP)
            for site_id in (-2, -3, -4, -5, -99)
        ],
        (*HIGH_ACTIVITY_ENROLMENT, -1, 15, 0, NIGHT_TIMESTAMP),
        (*HIGH_ACTIVITY_ENROLMENT, -1, 17, -4, NIGHT_TIMESTAMP),
        (*BLANK_ENROLMENT, -99, 42, 5, datetime(2014, 11, 5)),
        (*ISOLATED_ENROLMENT_KEY, -2, 3, 1, datetime(2015, 11, 3)),
        (
            *UNLISTED_ENROLMENT_KEY,
            -1,
            5,
            INT_MAX,
            datetime(2014, 10, 14, 23, 59, 59, 999999),
        ),
        (*UNLISTED_ENROLMENT_KEY, -1, 6, INT_MAX, datetime(2014, 10, 15)),
    ],
    "recommendation_requests": [
        (-1, 2, None, None, None, NIGHT_TIMESTAMP),
        (-1, 2, None, None, None, NIGHT_TIMESTAMP),
        (-2, 2, -1, [], [], NIGHT_TIMESTAMP),
        (
            -3,
            2,
            INT_MAX,
            [None, "ODD1", "ODD1", "odd1"],
            [None, "ODD1", "ODD1", "gone"],
            NIGHT_TIMESTAMP,
        ),
        (-4, -3, 2, [None], ["gone"], NIGHT_TIMESTAMP),
        (-5, 1, 4, None, [ISOLATED_ENROLMENT_KEY[0], "ODD1"], NIGHT_TIMESTAMP),
        (-6, 999, 0, None, None, NIGHT_TIMESTAMP),
        (-7, 999, 5, ["ODD1"], [], NIGHT_TIMESTAMP),
    ],
    "vle_export_lines": [
        *build_export_rows("odd.csv", CLICK_HEADER, *[text for text, _ in CLICK_LINES]),
        *build_export_rows("headless.csv", "A,2015J,1,2,3,4", start=2),
        *build_export_rows("misquoted.csv", f'"{CLICK_HEADER}', "A,2015J,1,2,3,4"),
        *build_export_rows(
            "twice.csv", f"date,{CLICK_HEADER},", "9,A,2015J,1,2,junk,4,"
        ),
        *build_export_rows("only_header.csv", CLICK_HEADER),
    ],
    "info_export_lines": [
        *build_export_rows(
            "z.csv", INFO_HEADER, "ODD1,2014J,2,M,,,,,1,,,Fail", "ODD1,2014J,2,,,,,,,,,"
        ),
        *build_export_rows(
            "Z.csv",
            INFO_HEADER,
            "ODD1,2014J,2,F,,,,,,,,Pass",
            'NEW,2016B,5,," a,",,,,,,,',
        ),
        *build_export_rows(
            "é.csv", INFO_HEADER, "ODD1,2014J,1,,,,,,x,,,", "ODD1,2014J,,,,,,,,,,"
        ),
    ],
}
