"""Rows that are made up for the tests and damaged on purpose: broken markup, cut files, bad addresses and log lines."""

from itertools import count

from tests.support.tables import at, day

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
FIRST_ID = 10_000


def build_port_row(
    link='<a href="/ix/1">IX</a>', ipv4="192.0.2.1", ipv6="2001:db8::1", speed="1G"
) -> str:
    return (
        f'<div class="row item"><div class="col-4">{link}<div class="asn">1</div></div>'
        f'<div class="col-5"><div data-edit-name="ipaddr4">{ipv4}</div><div data-edit-name=ipaddr6>{ipv6}</div></div>'
        f'<div class="narrow col"><div class="value speed">{speed}</div>'
        "<div data-edit-type=bool><img></div></div></div>"
    )


def facility(name="Hall", country="Land", city="Town") -> str:
    return (
        f'<div class="row item"><div class="col"><a href="/fac/1">{name}</a><div><b>x</b></div><div>7</div></div>'
        f'<div class="col"><div class="country">{country}</div><div class="city">{city}</div></div></div>'
    )


def build_profile_row(label: str, field: str, value: str) -> str:
    return f'<div class="row view_row"><div>{label}</div><div data-edit-name="{field}">{value}</div></div>'


def build_registry_page(profile="", ports="", facilities="") -> str:
    return (
        f'<html><body><div class="view_fields">{profile}</div><div id="list-exchanges">{ports}</div>'
        f'<div id="list-facilities">{facilities}</div></body></html>'
    )


def build_table_block(block: str, rows: str) -> str:
    return f'<div id="{block}"><table><thead><tr><td>head</thead><tbody>{rows}</tbody></table></div>'


def landed(
    page_id: int,
    html: str | None,
    fetched_at=at(32),
    asn="AS1",
    status=200,
    landed_at=None,
) -> tuple:
    return (
        page_id,
        asn,
        "https://site.example/",
        fetched_at,
        landed_at or fetched_at,
        status,
        html,
    )


REGISTRY_HTML = [
    None,
    "",
    f" {NBSP}\n",
    "no markup & 1 < 2 </HTML>",
    build_registry_page(),
    build_registry_page(
        build_profile_row("Notes on IPv4 Prefixes", "notes", "x")
        + build_profile_row("ipv4 prefixes", "info_prefixes4", "1")
        + build_profile_row("IPv4&#32;<b>Prefixes</b>", "info_prefixes4", f" 2{NBSP}")
        + '<div class="row view_row"><div>no field</div></div>'
        + build_profile_row("IPv6 Prefixes", "info_prefixes6", "")
        + build_profile_row("Last Updated", "updated", "no time")
    ),
    build_registry_page(
        ports=build_port_row()
        + build_port_row(speed="2G")
        + build_port_row(speed=f"\t1G{NBSP}")
        + build_port_row(link="no link", ipv4="", speed="")
        + build_port_row(link="<a>no href</a>")
        + build_port_row(
            link="<A title='a > b' HREF='/ix/2?a=1&amp;b=\"2\"'>A &amp;lt; \"B\", C\n</A>"
        )
        + '<div class="row item"></div><div class="item row">other class order</div>',
        facilities=facility("a", "b", "")
        + facility("a", "", "b")
        + facility("a", "b", "")
        + facility("None", "x", "y")
        + facility("None", "x", "y").replace('<a href="/fac/1">None</a>', "")
        + facility("two\nlines", " &#x1F310; ", "S&atilde;o"),
    ),
    build_registry_page(
        ports=f"<!-- {build_port_row(speed='8G')} --><script>'{build_port_row(speed='9G')}'</script>"
        + build_port_row(ipv4="192.0.2.9")
    ),
    build_registry_page(ports=build_port_row(ipv4="192.0.2.7")).split("2001:db8")[0]
    + "2001",
    '<div title=\'<div id="list-exchanges">\' data-id="list-facilities">'
    + build_port_row()
    + "</div></html>",
]

ROUTING_HTML = [
    None,
    "",
    build_table_block(
        "prefixes6",
        "<tr><td><a> 2001:db8::/32</a><td>&nbsp;two\nlines <tr><tr><td>no link<td></td><td>extra",
    ),
    build_table_block(
        "peers",
        "<tr><td>1<td>A &lt;B&gt;<td>&nbsp;<td><a href=/AS2> AS2 </a></tbody><tbody><tr><td>later",
    ),
    "<DIV ID=peers6><TABLE><TR><TD>1<TD>no tbody<BR>tag<TD>X<TD><A>AS3</A></TABLE></DIV></html>",
    build_table_block(
        "ix",
        '<tr><td><a>I\nX</a><td>XA<td>Town<td class="font-small">a<br>b<br/>&amp;<!-- c --><br />\n</td>'
        "<td class='font-small'><b>d</b></TD><tr><td><a></a><td><td><td class=\"font-small\">",
    ),
    '<div id="ix"><table><tbody><tr><td><a>Cut</a><td>XB<td>Town<td class="font-small">192.0.2.1<br>192.0',
    "<title>Prefixes Originated (v4): 1</title><body>Prefixes <i>Origi</i>nated&nbsp;(v4):<p>2<b>3</b><br>4",
    'Prefixes Originated (v6): none <div id="footer">Updated 30 Feb 2026</div>',
    f'<div id="footer"> Updated{WIDE_SPACE}03 Jan\n2026</div>Prefixes Originated (v4): ',
    '<div id="footer">Updated</div></html>',
]

GENERIC_PAGES = [
    (None, "<nav><a href=/a>no url</a></nav>"),
    ("site.example/path", "<nav><a href=/a>no scheme</a></nav><title></title>track()"),
    (
        "http://Site.example:80?x",
        "<NAV><p><a>no href</a><p><a href='/&auml;?a&amp;b'> A\n&amp; B&nbsp;</a></NAV><a>out</a>",
    ),
    ("https://site.example", None),
    ("https://site.example", ""),
    (
        "https://site.example",
        "a<span>b</span><em>c</em><!-- x -->d<style>p{}</style>&lt;p&gt;&amp;amp;<script>track(7",
    ),
    (
        "https://site.example",
        '<h1>open<div class="big ad"> <b>ad</b> </div><footer>one</footer><nav></nav><nav><a>x</a>',
    ),
]

PREFIXES = {
    4: [
        *("0.0.0.0/0", "10.0.0.0/008", "10.0.0.0/33", "10.0.0.1/8"),
        *("010.0.0.0/8", "10.0.0/8", "256.0.0.0/8", "10.0.0.0"),
        *(
            "10.0.0.0/",
            "10.0.0.0/8/8",
            "10.0.0.0/0008",
            f"{NBSP}10.0.0.0/9\n",
            "10.0.0.0\n/9",
            "::/0",
            "",
            None,
            "/",
        ),
    ],
    6: [
        *(
            "::/0",
            "::1/128",
            "1::/16",
            "2001:DB8:0:0:1:0:0:1/128",
            "2001:0db8:0:0:1:0:0:0/80",
            "1:0:1:0:1:0:1:0/128",
        ),
        *(
            "1:2:3:4:5:6:7::/128",
            "1:2:3:4::5:6:7:8/128",
            "1::2::3/128",
            ":::/0",
            "::1.2.3.4/128",
            "fe80::%0/64",
        ),
        *(
            "10:0:0:a0:0:0:0:b00/128",
            "12345::/16",
            "::/129",
            "::1/127",
            "10.0.0.0/8",
            ":1::/32",
            "1:2:3:4:5:6:7/112",
        ),
    ],
    5: ["10.0.0.0/8"],
}

PORT_HEADER = "Exchange,Ipaddr4,Ipaddr6,Speed,Url,Date\r\n"
CSV_FILES = [
    (
        "AS1_public_peering_03_Dec_2025.csv",
        PORT_HEADER
        + 'IX, 1 ,,None,"None",2025-12-03\r\n\r\n"a""b,\r\nc","",x,y,z,2025-12-03',
    ),
    (
        "AS1_public_peering_03_Dec_2025.csv",
        PORT_HEADER + "IX, 1 ,,2G,u,2025-12-03\nIX,a,b,c,d,2025-02-30\n \nx,y\n",
    ),
    ("AS1_public_peering_03_Dec_2025.csv", None),
    (
        "AS1_public_peering_3_Dec_2025.csv",
        PORT_HEADER + 'IX,a,b,c,d,2025-12-3\r\nIX,a,b,c,d,"2025-12-03\r\n',
    ),
    ("AS1_public_peering_31_Nov_2025.csv", PORT_HEADER),
    (
        "AS1_private_peering_03_DEC_2025.csv",
        BOM + '\nDate,"Url",City,Country,Facility\n2025-12-03,None,,"""",F\n,,,,\n',
    ),
    (
        "AS2_registry_counts_03_Dec_2025.csv",
        "Date,IPv4_Prefixes,IPv4_Prefixes,Last_Updated\r\n2025-12-03,1,2,x\r\n",
    ),
    ("AS1_registry_counts_03_Dec_2025.csv\n", ""),
]

LOG_LINES = {
    FIRST_ID: [
        "banner",
        "03/12/2025 11:59:58 AM- root - INFO - Loading a - b",
        None,
        "31/11/2025 12:00:00 PM- root - INFO - no such day",
        "03/12/2025 00:00:00 PM- root - INFO - no such hour",
        "03/12/2025 12:00:00 pm- root - INFO - lower case",
        "03/12/2025 12:00:00 PM- root - one separator",
        "03/12/2025 12:00:01 PM-  -  ERROR  - Row 1 inserted",
        "03/12/2025 12:00:02 PM- root - INFO - Row 2 inserted\n",
        "03/12/2025 12:00:02 PM- root - INFO - Loaded a - b",
        "03/12/2025 12:00:02 PM- root - INFO - Loading ",
        "",
    ],
    FIRST_ID + 1: ["03/12/2025 11:59:58 AM- root - INFO - Run finished"],
    FIRST_ID + 2: ["03/12/2025 11:59:59 PM- root - INFO - Run finished"],
    FIRST_ID + 3: ["03/12/2025 11:59:59 PM- root - INFO - Run finished"],
    FIRST_ID + 4: ["03/12/2025 11:59:59 PM- root - INFO - "],
    FIRST_ID + 5: ["04/12/2025 12:00:00 AM- root - INFO - Run finished"],
    FIRST_ID + 6: ["no entry at all"],
}

_PORTS = [
    (1, "IX", "192.0.2.1", "2001:DB8::1", "2.5G", "https://site.example/ix/007", "k1"),
    (1, "IX", "192.0.2.1", "2001:DB8::1", "1T", None, "k1"),
    (
        1,
        f" IX{WIDE_SPACE}",
        "\t192.0.2.1",
        "2001:DB8::1",
        "10g",
        "https://site.example/ix/7\n",
        "K1",
    ),
    (1, None, None, None, None, "/ix/1234567890123456789", "k2"),
    (2, "", "", "", "0.001M", "", "k3"),
    (2, "IX", "192.0.2.1", "2001:DB8::1", f"999999.999T{NBSP}", None, "k1"),
    (3, "IX", " 1 ", "", "10 G", None, "k4"),
    (
        9,
        "\N{FULLWIDTH LATIN CAPITAL LETTER F}ibre-IX",
        "192.0.2.01",
        "x",
        "1.G",
        None,
        "k5",
    ),
    (9, "\N{GLOBE WITH MERIDIANS}", "255.255.255.255", None, "1.0015G", None, "k6"),
    (9, "long " * 16, "256.0.0.1", None, "", None, "k7"),
    (9, "longer " * 30, "1.2.3", None, "1234567M", None, "k8"),
]
_ROUTING_NAMES = [
    "FIBRE\N{COMBINING ACUTE ACCENT} IXP",
    "\N{GLOBE WITH MERIDIANS}",
    None,
    "",
    "long " * 16 + "er",
    "onger " + "longer " * 29,
]
_COUNTS = [
    ("007", "1,500", "2025-02-30"),
    (f"8{NBSP}", "", " 2026-01-05 "),
    ("1234567890", None, "2025-1-5"),
    ("-1", "0", ""),
]
_ADDRESS_CELLS = "<td\n>192.0.2.1,,192.0.2.1 ,a<b", "2001:DB8::1,1:2:3:4:5:6:7:8,::,:"
_CHAIN_ASNS = [f"AS9{(index * 7) % 12:02d}" for index in range(12)]


def _with_ids(rows) -> list[tuple]:
    return [(row_id, *row) for row_id, row in zip(count(FIRST_ID), rows)]


def build_edge_case_rows() -> dict[str, list[tuple]]:
    """Return edge-case rows for every table, with IDs both below and above the sample data's range."""
    fetch_times = [at(32, minutes=30 * step - 60) for step in range(20)]
    return {
        "networks": [
            ("AS1", None, None, None),
            ("AS5", "Never fetched", "access", "XA"),
        ],
        "pages": _with_ids(GENERIC_PAGES),
        "registry_pages": [
            *map(landed, count(-20), REGISTRY_HTML, fetch_times),
            landed(-40, None, at(20), status=None, landed_at=at(20, hours=1)),
            landed(
                -41,
                None,
                at(20, minutes=30, microseconds=1),
                status=429,
                landed_at=at(20, microseconds=5),
            ),
        ],
        "routing_pages": list(map(landed, count(-20), ROUTING_HTML, fetch_times)),
        "prefix_counts": [
            ("AS1", site, day(day_number), *cells, "key")
            for site, days in (
                ("registry", (2, 12, 13, 14)),
                ("routing", (1, 1, 12, 31)),
                ("other", (1, 2, 3, 4)),
            )
            for day_number, cells in zip(days, _COUNTS)
        ],
        "public_peering": [
            (-row_id, "AS1", day(day_number), *rest)
            for row_id, day_number, *rest in _with_ids(_PORTS)
        ],
        "private_peering": [
            (-1, "AS1", day(1), " Hall\n", f"{NBSP}LAND", "", "u1", "ab"),
            (-2, "AS1", day(1), None, None, None, None, "AB"),
            (-3, "AS2", day(1), '"', "land", "Unknown", "u1", "ab"),
            (-4, "AS2", day(1), "", "", "\N{GLOBE WITH MERIDIANS} " * 20_000, "", "cd"),
            (-5, "AS3", day(1), "", "", "", "", "cd"),
        ],
        "prefixes": [
            *(
                ("AS1", version, day(9), text, None, "key")
                for version, texts in PREFIXES.items()
                for text in texts
            ),
            *(
                ("AS2", 4, day(9), text, "d", "key")
                for text in ("0.0.0.0/1", "128.0.0.0/2", "192.0.0.0/2")
            ),
            ("AS2", 4, day(9), "10.0.0.0/8", "d", "key"),
            ("AS3", 6, day(1), "0:0::1/128", "d", "key"),
            ("AS4", 6, day(1), "::0001/128", "d", "key"),
            ("AS4", 6, day(2), None, "d", "key"),
        ],
        "peers": [
            ("AS1", 4, day(1), None, None, None, "key"),
            ("AS1", 4, day(2), "", "", "", "key"),
            ("AS1", 4, day(3), "Self", "X", "AS1", "key"),
            ("AS1", 5, day(3), None, "X", "AS2", "key"),
            *(
                (asn, 6, day(3), "Link", "", peer, "key")
                for asn, peer in zip(_CHAIN_ASNS, _CHAIN_ASNS[1:])
            ),
        ],
        "exchange_presence": [
            ("AS1", day(4), name, None, None, *_ADDRESS_CELLS, "key")
            for name in _ROUTING_NAMES
        ],
        "snapshot_files": _with_ids(
            ("AS1", name, at(3), text) for name, text in CSV_FILES
        ),
        "run_logs": [
            (run_id, line_no, "AS1", "registry", line)
            for run_id, lines in LOG_LINES.items()
            for line_no, line in zip(count(1, 70_000), lines)
        ]
        * 2,
    }
