"""License detection rules, in priority order.

Patterns are Java regular expressions matched against lowercase words joined by single spaces:
"Apache-2.0" is normalized to "apache 2 0". They always match whole words. Keywords act as a
prefilter for each rule, so every match of the pattern must contain at least one of them.
"""

from itertools import product
from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule. `confidence` (0 to 1) is how strongly a match implies `label`."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


_LICENSE = "licen[cs]e"
_GPL = f"general public {_LICENSE}"
_OR_LATER = f"(?:of the {_LICENSE} )?(?:or|and) (?:at your option )?(?:any )?(?:later|newer)(?: version)?"


def _version_pattern(version: str) -> str:
    """Build a regex for common version formats: "2 0" also matches "v2" and "version 2.0"."""
    digits = f"{version[:-2]}(?: 0)?" if version.endswith(" 0") else version
    return f"(?:version |v ?)?{digits}"


def _word_gap_pattern(max_words: int) -> str:
    """Build a regex that matches up to `max_words` words, such as a product name."""
    return f"(?: [^ ]+){{0,{max_words}}}?"


def _build_rules(confidence: float, *signatures: tuple[str, str, str]) -> list[Rule]:
    return [
        Rule(label, tuple(keywords.split()), pattern, confidence)
        for label, keywords, pattern in signatures
    ]


# Phrases from the license texts.
_LICENSE_TEXT_RULES = _build_rules(
    1.0,
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"neither the names? of{_word_gap_pattern(16)} may be used to endorse",
    ),
    (
        "bsd-2-clause",
        "redistributions",
        "redistributions in binary form must reproduce the above",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "bsl-1.0",
        "obtaining",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "ofl-1.1",
        "obtaining",
        "free of charge to any person obtaining a copy of the font software",
    ),
    (
        "unicode",
        "obtaining",
        "to any person obtaining a copy of (?:the unicode )?data files",
    ),
    (
        "mit",
        "obtaining",
        "free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "portions",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "isc",
        "hereby",
        "with or without fee is hereby granted provided that the above copyright",
    ),
    (
        "0bsd",
        "hereby",
        "with or without fee is hereby granted the software is provided",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("libpng", "png", "the png reference library is supplied as is"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    ("cc0-1.0", "affirmer", "affirmer hereby overtly fully permanently irrevocably"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2.0",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "ensure cooperation with the community in the case of network",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "copyleft license for software and other kinds of works the licenses",
    ),
    (
        "lgpl-3.0",
        "supplemented",
        "supplemented by the additional permissions listed below",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    ("psf-2.0", "psf", "psf hereby grants licensee a nonexclusive royalty free"),
    ("php", "php", "products derived from this software may not be called php"),
    (
        "tcl",
        "hereby",
        "the authors hereby grant permission to use copy modify distribute",
    ),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "elastic-2.0",
        "hosted",
        "not provide the software to third parties as a hosted or managed",
    ),
    (
        "busl-1.1",
        "anniversary",
        "effective on the change date or the fourth anniversary",
    ),
    (
        "blueoak-1.0.0",
        "everyone",
        "gives everyone as much permission to work with this software",
    ),
    (
        "proprietary",
        "unauthorized unauthorised",
        f"unauthori[sz]ed copying{_word_gap_pattern(8)} prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        f"no part of this{_word_gap_pattern(3)} may be reproduced",
    ),
)

# URLs where licenses are published.
_URL_RULES = _build_rules(
    0.95,
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("mit", "mit", "mit license org"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl", "gnu", "gnu org (?:licenses|copyleft) (?:lgpl|lesser)"),
    ("agpl", "gnu", "gnu org licenses agpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("cc0-1.0", "publicdomain", "creativecommons org publicdomain zero(?: 1 0)?"),
    ("public-domain", "publicdomain", "creativecommons org publicdomain mark(?: 1 0)?"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("php", "php", "php net license"),
    ("lppl", "lppl", "latex project org lppl"),
    ("unicode", "unicode", "unicode org (?:copyright|license)"),
)


def _gnu_signatures() -> list[tuple[str, str, str]]:
    """Build full and abbreviated signatures for each GNU license version and "or later" variant."""
    families = [
        ("agpl", "affero", f"affero {_GPL}", ["3 0", "1 0"]),
        ("lgpl", "lesser library", f"(?:lesser|library) {_GPL}", ["3 0", "2 1", "2 0"]),
        ("gpl", "general", _GPL, ["3 0", "2 0", "1 0"]),
        (
            "gfdl",
            "documentation",
            f"free documentation {_LICENSE}",
            ["1 3", "1 2", "1 1"],
        ),
    ]
    publisher = "(?:as published by the free software foundation )?(?:either )?"
    suffixes = [("-or-later", f" {_OR_LATER}"), ("", "")]
    signatures = []
    for family, keywords, name, versions in families:
        for version, (label_suffix, pattern_suffix) in product(versions, suffixes):
            label = f"{family}-{version.replace(' ', '.')}{label_suffix}"
            major = version[0]
            short_keywords = f"{family} {family}{major} {family}v{major}"
            short_pattern = f"{family}(?: |(?=v?{major})){_version_pattern(version)}{pattern_suffix}"
            signatures += [
                (
                    label,
                    keywords,
                    f"(?:gnu )?{name} {publisher}{_version_pattern(version)}{pattern_suffix}",
                ),
                (label, short_keywords, f"(?:gnu )?{short_pattern}"),
            ]
    return signatures


def _creative_commons_signatures(versions: list[str]) -> list[tuple[str, str, str]]:
    """Build signatures for the full name, abbreviation and URL of each CC BY variant."""
    term_patterns = {
        "nc": "non ?commercial",
        "sa": "share ?alike",
        "nd": "no ?deriv(?:s|atives?)",
    }
    signatures = []
    for terms, version in product(["nc sa", "nc nd", "nc", "sa", "nd", ""], versions):
        label = "-".join(["cc-by", *terms.split(), version.replace(" ", ".")]).rstrip(
            "-"
        )
        version_suffix = [_version_pattern(version)] if version else []
        short_pattern = " ".join(["by", *terms.split(), *version_suffix])
        long_pattern = " ".join(
            ["attribution", *map(term_patterns.get, terms.split()), *version_suffix]
        )
        signatures += [
            (label, "commons", f"creative commons (?:{long_pattern}|{short_pattern})"),
            (
                label,
                "cc creativecommons",
                f"(?:cc|creativecommons org licenses) {short_pattern}",
            ),
        ]
    return signatures


# License names and SPDX identifiers with an explicit version.
_VERSION_RULES = _build_rules(
    0.9,
    *_gnu_signatures(),
    *_creative_commons_signatures(["4 0", "3 0", "2 5", "2 0", "1 0"]),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_version_pattern('2 0')}",
    ),
    ("apache-2.0", "apache asl", "(?:apache|asl) v?2 0"),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{_LICENSE} {_version_pattern('1 1')}",
    ),
    (
        "apache-1.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_version_pattern('1 0')}",
    ),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("bsd-1-clause", "bsd", "bsd 1 clause|(?:1|one) clause bsd"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd 2 clause|(?:(?:2|two) clause|simplified) bsd(?: {_LICENSE})?",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"bsd 3 clause|(?:3|three) clause bsd(?: {_LICENSE})?"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd 4 clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_version_pattern('2 0')}",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_version_pattern('1 1')}",
    ),
    (
        "mpl-1.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_version_pattern('1 0')}",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"eclipse public {_LICENSE} {_version_pattern('2 0')}|epl v?2 0",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"eclipse public {_LICENSE} {_version_pattern('1 0')}|epl v?1 0",
    ),
    (
        "eupl-1.2",
        "eupl union",
        f"(?:european union public {_LICENSE}|eupl) {_version_pattern('1 2')}",
    ),
    (
        "eupl-1.1",
        "eupl union",
        f"(?:european union public {_LICENSE}|eupl) {_version_pattern('1 1')}",
    ),
    ("cddl-1.1", "cddl", f"cddl {_version_pattern('1 1')}"),
    ("cddl-1.0", "cddl", f"cddl {_version_pattern('1 0')}"),
    (
        "artistic-2.0",
        "artistic",
        f"artistic (?:{_LICENSE} {_version_pattern('2 0')}|2 0)",
    ),
    (
        "artistic-1.0",
        "artistic",
        f"artistic (?:{_LICENSE} {_version_pattern('1 0')}|1 0)",
    ),
    (
        "afl-3.0",
        "academic afl",
        f"academic free {_LICENSE} {_version_pattern('3 0')}|afl 3 0",
    ),
    (
        "afl-2.1",
        "academic afl",
        f"academic free {_LICENSE} {_version_pattern('2 1')}|afl 2 1",
    ),
    (
        "osl-3.0",
        "osl software",
        f"open software {_LICENSE} {_version_pattern('3 0')}|osl 3 0",
    ),
    (
        "ecl-2.0",
        "educational ecl",
        f"educational community {_LICENSE} {_version_pattern('2 0')}|ecl 2 0",
    ),
    (
        "ofl-1.1",
        "font ofl",
        f"(?:(?:sil )?open font {_LICENSE}|ofl) {_version_pattern('1 1')}",
    ),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {_LICENSE}|lppl) {_version_pattern('1 3')}[a-c]?",
    ),
    ("cecill-2.1", "cecill", f"cecill {_version_pattern('2 1')}"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "zpl-2.1",
        "zope zpl",
        f"(?:zope public {_LICENSE}|zpl) {_version_pattern('2 1')}",
    ),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {_LICENSE}|apsl) {_version_pattern('2 0')}",
    ),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE} {_version_pattern('3 01')}|version 3 01 of the php {_LICENSE}",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_version_pattern('2 0')}"),
    ("mulanpsl-2.0", "mulan mulanpsl", f"mulan ?psl {_version_pattern('2 0')}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"open government {_LICENSE} {_version_pattern('3 0')}|ogl uk 3 0",
    ),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    (
        "cc0-1.0",
        "cc0 commons",
        "cc0(?: 1 0)?(?: universal)?|creative commons (?:cc0|zero)",
    ),
    ("classpath-exception", "classpath", "classpath exception(?: 2 0)?"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc (?:runtime library )?exception"),
    ("linux-syscall-note", "syscall", "linux syscall note"),
)

# License names without a version, and licenses that have only one version.
_NAME_RULES = _build_rules(
    0.75,
    *_creative_commons_signatures([""]),
    ("agpl", "affero agpl", f"(?:gnu )?(?:affero (?:{_GPL}|gpl)|agpl)"),
    (
        "lgpl",
        "lesser library lgpl",
        f"(?:gnu )?(?:(?:lesser|library) (?:{_GPL}|gpl)|lgpl)",
    ),
    ("gpl", "gnu", f"gnu (?:{_GPL}|public {_LICENSE}|gpl)"),
    ("gfdl", "gfdl documentation", f"(?:gnu )?free documentation {_LICENSE}|gfdl"),
    (
        "mit",
        "mit",
        f"(?:licen[cs]ed|released|distributed) under (?:the |an )?mit(?: {_LICENSE})?",
    ),
    ("mit", "mit", "spdx license identifier mit|mit licen(?:ce|[cs]ed)"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit", "licencia lizenz", "licencia mit|mit lizenz"),
    (
        "apache",
        "apache",
        "apache (?:software licen[cs]e|licence|lizenz)|licen(?:ce|cia) apache",
    ),
    ("gpl", "publique", "licence publique générale(?: gnu)?"),
    ("gpl", "licencia", "licencia pública general(?: de gnu)?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}|{_LICENSE} (?:identifier )?isc"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}|{_LICENSE} (?:identifier )?zlib"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl-1.0", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("eupl", "eupl union", f"european union public {_LICENSE}|eupl"),
    (
        "cddl",
        "cddl distribution",
        f"common development and distribution {_LICENSE}|cddl",
    ),
    ("cpl-1.0", "common", f"common public {_LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("spl-1.0", "sun", f"sun public {_LICENSE}"),
    ("sissl", "sissl standards", f"sun industry standards source {_LICENSE}|sissl"),
    ("lpl", "lucent", f"lucent public {_LICENSE}"),
    ("qpl-1.0", "q qpl", f"q public {_LICENSE}|qpl 1 0"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("ms-pl", "microsoft ms", f"microsoft public {_LICENSE}|ms pl"),
    ("ms-rl", "microsoft ms", f"microsoft reciprocal {_LICENSE}|ms rl"),
    ("bsl-1.0", "boost bsl", f"boost software {_LICENSE}|bsl 1 0"),
    ("busl-1.1", "business busl", f"business source {_LICENSE}|busl 1 1"),
    ("sspl-1.0", "server sspl", f"server side public {_LICENSE}|sspl"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("upl-1.0", "permissive upl", f"universal permissive {_LICENSE}|upl 1 0"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("artistic", "perl", f"perl artistic {_LICENSE}|same terms as perl itself"),
    ("ruby", "ruby", f"ruby {_LICENSE}|same terms as ruby"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("w3c", "w3c", f"w3c (?:software|document){_word_gap_pattern(3)} {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ufl", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("ipa", "ipa", f"ipa font {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("solderpad", "solderpad", f"solderpad (?:hardware )?{_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail rail", "openrail|open rail m"),
    ("odbl-1.0", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("pddl-1.0", "dedication", f"public domain dedication and {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("lal", "art", f"licence art libre|free art {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
)

# Generic names of the three most common license families.
FAMILY_MENTION_RULES = _build_rules(
    0.6,
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
)

# Rights notices that do not name a specific license.
_NOTICE_RULES = _build_rules(
    0.3,
    ("creative-commons", "commons", "creative commons"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei domaine", "gemeinfrei|dans le domaine public"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "commercial use is (?:strictly )?(?:prohibited|forbidden)",
    ),
    (
        "research-only",
        "purposes",
        "for (?:academic|research|educational) purposes only",
    ),
    ("no-ai-training", "train", "not be used to train (?:ai|artificial intelligence)"),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    ("all-rights-reserved", "reservados", "todos los derechos reservados"),
)

RULES = (
    *_LICENSE_TEXT_RULES,
    *_VERSION_RULES,
    *_URL_RULES,
    *_NAME_RULES,
    *FAMILY_MENTION_RULES,
    *_NOTICE_RULES,
)
