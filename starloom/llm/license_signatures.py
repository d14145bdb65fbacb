"""Signatures that detect licenses and rights statements by name, URL and characteristic wording.

Patterns match whole words in lowercased, single-space-separated text, so ``GPL-2.0`` is normalized to ``gpl 2 0``.
Each entry is a ``(label, keyword, pattern)`` tuple, where every match must contain the keyword.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float
    pinned: bool = False
    """Whether matches are reported even when contained in a match of equal or higher priority."""


LICENSE = "licen[cs]e"
LICENSED_UNDER = r"(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
CC_ATTRIBUTION = "creative commons (?:licen[cs]e )?attribution"
AS_PUBLISHED = "as published by the free software foundation (?:either )?version"
PERMISSION_GRANT = "permission is hereby granted free of charge to any person"
SHARE_ALIKE = "share ?alike"
NON_COMMERCIAL = "non ?commercial"
NO_DERIVATIVES = "no ?deriv(?:s|atives|ative works)"


def _version(number: str) -> str:
    """Build a regex for the version after a license name, with an optional "version" or "v" and trailing zero."""
    return rf" (?:version |ver |v ?)?{number}(?: 0)?(?! [1-9](?: |$))"


# The three most common license families, which are always reported.
FAMILY_PATTERNS = [
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
]

# Phrases from license texts and their standard notices.
LICENSE_TEXT_PATTERNS = [
    ("mit", "hereby", f"{PERMISSION_GRANT} obtaining a copy of this software"),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "bsl-1.0",
        "hereby",
        f"{PERMISSION_GRANT} or organization obtaining a copy of the software",
    ),
    ("ofl-1.1", "hereby", f"{PERMISSION_GRANT} obtaining a copy of the font software"),
    (
        "unicode",
        "unicode",
        f"{PERMISSION_GRANT} obtaining a copy of the unicode data files",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the names? of (?:\S+ ){1,16}may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "implied",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "gpl",
        "redistribute",
        "you can redistribute it and or modify it under the terms of the gnu general",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "is a free copyleft license for software and other kinds of works(?! specifically)",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "cooperation with the community in the case of network server software",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("fsfullr", "unlimited", "gives unlimited permission to copy and or distribute it"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    (
        "openssl",
        "openssl",
        "software developed by the openssl project for use in the openssl toolkit",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium",
    ),
    (
        "classpath-exception",
        "independent",
        "give you permission to link this library with independent modules",
    ),
    (
        "proprietary",
        "strictly",
        r"unauthori[sz]ed (?:copying|use|reproduction) (?:\S+ ){0,10}is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work|document|website) may be reproduced",
    ),
]

# License names that include a version or a variant.
VERSION_PATTERNS = [
    ("apache-1.0", "apache", f"apache (?:software )?{LICENSE}{_version('1')}"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE}{_version('1 1')}"),
    ("apache-2.0", "apache", f"apache (?:software )?{LICENSE}{_version('2')}"),
    (
        "apache-2.0",
        "apache",
        f"(?:{LICENSED_UNDER}|identifier |{LICENSE} )apache 2(?: 0)?|apache 2(?: 0)? {LICENSE}d?",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl-1.0", "general", f"general public {LICENSE}{_version('1')}"),
    ("gpl-2.0", "general", f"general public {LICENSE}(?: gpl)?{_version('2')}"),
    ("gpl-3.0", "general", f"general public {LICENSE}(?: gpl)?{_version('3')}"),
    ("gpl-2.0", "gnu", f"gnu general public {LICENSE} {AS_PUBLISHED} 2"),
    ("gpl-3.0", "gnu", f"gnu general public {LICENSE} {AS_PUBLISHED} 3"),
    ("gpl-2.0", "gpl", f"gpl{_version('2')}"),
    ("gpl-3.0", "gpl", f"gpl{_version('3')}"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("lgpl-2.0", "library", f"library general public {LICENSE}{_version('2')}"),
    (
        "lgpl-2.1",
        "lesser",
        f"lesser general public {LICENSE}(?: lgpl)?{_version('2 1')}",
    ),
    ("lgpl-3.0", "lesser", f"lesser general public {LICENSE}(?: lgpl)?{_version('3')}"),
    ("lgpl-2.0", "lgpl", f"lgpl{_version('2')}"),
    ("lgpl-2.1", "lgpl", f"lgpl{_version('2 1')}"),
    ("lgpl-3.0", "lgpl", f"lgpl{_version('3')}"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("agpl-1.0", "affero", f"affero general public {LICENSE}{_version('1')}"),
    ("agpl-3.0", "affero", f"affero general public {LICENSE}(?: agpl)?{_version('3')}"),
    ("agpl-3.0", "agpl", f"agpl{_version('3')}"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("gfdl-1.1", "documentation", f"free documentation {LICENSE}{_version('1 1')}"),
    ("gfdl-1.2", "documentation", f"free documentation {LICENSE}{_version('1 2')}"),
    ("gfdl-1.3", "documentation", f"free documentation {LICENSE}{_version('1 3')}"),
    ("mpl-1.0", "mozilla", f"mozilla public {LICENSE}{_version('1')}"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE}{_version('1 1')}"),
    ("mpl-2.0", "mozilla", f"mozilla public {LICENSE}{_version('2')}"),
    ("mpl-1.1", "mpl", "mpl v?1 1"),
    ("mpl-2.0", "mpl", "mpl v?2 0"),
    ("epl-1.0", "eclipse", f"eclipse public {LICENSE}{_version('1')}"),
    ("epl-2.0", "eclipse", f"eclipse public {LICENSE}{_version('2')}"),
    ("epl-1.0", "epl", "epl (?:1 0|v10)"),
    ("epl-2.0", "epl", "epl (?:2 0|v20)"),
    ("eupl-1.1", "eupl", f"eupl{_version('1 1')}"),
    ("eupl-1.2", "eupl", f"eupl{_version('1 2')}"),
    ("cddl-1.0", "cddl", f"cddl{_version('1')}"),
    ("cddl-1.1", "cddl", f"cddl{_version('1 1')}"),
    ("artistic-1.0", "artistic", f"artistic {LICENSE}{_version('1')}"),
    (
        "artistic-2.0",
        "artistic",
        f"artistic {LICENSE}{_version('2')}|identifier artistic 2 0",
    ),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd {LICENSE}",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {LICENSE}",
    ),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    ("0bsd", "0bsd", "0bsd"),
    ("mit-0", "mit", f"mit no attribution|(?:identifier|{LICENSE}) mit 0"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill-2.1", "cecill", f"cecill{_version('2 1')}"),
    ("ofl-1.1", "font", f"open font {LICENSE}{_version('1 1')}"),
    ("ofl-1.1", "ofl", "ofl 1 1|scripts sil org ofl"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}|boost org license 1 0"),
    ("busl-1.1", "business", f"business source {LICENSE}"),
    ("cc0-1.0", "cc0", "cc0"),
    ("cc0-1.0", "commons", "creative commons (?:zero|public domain dedication)"),
    ("cc0-1.0", "publicdomain", "creativecommons org publicdomain zero"),
    ("cc-pdm", "publicdomain", "creativecommons org publicdomain mark"),
    ("cc-pdm", "domain", "public domain mark"),
    ("cc-by", "cc", f"cc by(?= [1-4] [05]| {LICENSE})|(?<=under )cc by"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by", "attribution", CC_ATTRIBUTION),
    ("cc-by-sa", "attribution", f"(?:{CC_ATTRIBUTION}|attribution) {SHARE_ALIKE}"),
    ("cc-by-nc", "attribution", f"(?:{CC_ATTRIBUTION}|attribution) {NON_COMMERCIAL}"),
    ("cc-by-nd", "attribution", f"(?:{CC_ATTRIBUTION}|attribution) {NO_DERIVATIVES}"),
    (
        "cc-by-nc-sa",
        "attribution",
        f"(?:{CC_ATTRIBUTION}|attribution) {NON_COMMERCIAL} {SHARE_ALIKE}",
    ),
    (
        "cc-by-nc-nd",
        "attribution",
        f"(?:{CC_ATTRIBUTION}|attribution) {NON_COMMERCIAL} {NO_DERIVATIVES}",
    ),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by", "namensnennung", "(?<=commons )namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "partage",
        f"(?:{CC_ATTRIBUTION}|attribution) partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        f"(?:{CC_ATTRIBUTION}|attribution) pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-nd",
        "modification",
        f"(?:{CC_ATTRIBUTION}|attribution) pas de modification",
    ),
    ("cc-by-sa", "atribución", "atribución compartir ?igual"),
    ("cc-by-nc", "atribución", "atribución no ?comercial"),
    ("cc-by-nd", "atribución", "atribución sin ?(?:derivadas|obra derivada)"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {LICENSE} agreement) permissive",
    ),
    ("cdla-sharing", "sharing", f"(?:cdla|community data {LICENSE} agreement) sharing"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    (
        "commons-clause",
        "commons",
        f"commons clause (?:{LICENSE} )?(?:condition|restriction)|with commons clause",
    ),
]

# License names without a version.
NAME_PATTERNS = [
    (
        "mit",
        "mit",
        f"(?:{LICENSED_UNDER}|license identifier |opensource org licenses )mit|mit (?:licence|{LICENSE}d)",
    ),
    ("mit", "expat", f"expat {LICENSE}"),
    ("apache", "apache", f"apache (?:licence|software {LICENSE})"),
    ("gpl", "general", "general public licence"),
    ("gpl", "gpl", f"(?:(?<=gnu )|(?<=under )|(?<=under the ))gpl|gpl(?= {LICENSE})"),
    ("lgpl", "general", f"(?:lesser|library) general public {LICENSE}"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "affero", f"affero (?:gpl|(?:general )?public {LICENSE})"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "documentation", f"free documentation {LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {LICENSE}"),
    ("eupl", "union", f"european union public {LICENSE}"),
    ("cddl", "development", f"common development and distribution {LICENSE}"),
    ("cpl", "common", f"common public {LICENSE}"),
    ("cpal", "attribution", f"common public attribution {LICENSE}"),
    ("bsd", "bsd", f"bsd(?= (?:style |like )?{LICENSE})"),
    ("isc", "isc", f"isc {LICENSE}|(?:identifier|{LICENSE}) isc"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}|identifier zlib"),
    ("libpng", "libpng", f"libpng {LICENSE}"),
    ("curl", "curl", f"curl {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("openldap", "openldap", f"openldap public {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("python", "python", f"python software foundation {LICENSE}"),
    ("python", "psf", f"psf {LICENSE} agreement"),
    ("php", "php", f"the php {LICENSE}"),
    ("ruby", "ruby", f"(?:the ruby|ruby s) {LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
    (
        "artistic",
        "artistic",
        f"(?:(?<=perl )|(?<=under the )|(?<=terms of the ))artistic {LICENSE}",
    ),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("osl", "software", f"open software {LICENSE}"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("upl", "permissive", f"universal permissive {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("ipl", "ibm", f"ibm public {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("spl", "sun", f"sun public {LICENSE}"),
    ("sissl", "standards", f"sun industry standards source {LICENSE}"),
    ("lpl", "lucent", f"lucent public {LICENSE}"),
    ("qpl", "q", f"q public {LICENSE}"),
    ("erlpl", "erlang", f"erlang public {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("ijg", "jpeg", f"independent jpeg group (?:s )?{LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software {LICENSE})"),
    ("blueoak", "oak", f"blue oak model {LICENSE}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "(?:the|identifier) unlicense|unlicense org"),
    ("beerware", "beerware", "beerware"),
    ("sspl", "server", f"server side public {LICENSE}"),
    ("elastic", "elastic", f"elastic {LICENSE}"),
    ("fsl", "functional", f"functional source {LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("openrail", "openrail", "openrail"),
    ("ofl", "font", f"open font {LICENSE}"),
    ("ipa", "ipa", f"ipa font {LICENSE}"),
    ("ufl", "ubuntu", f"ubuntu font {LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {LICENSE})"),
    ("solderpad", "solderpad", f"solderpad hardware {LICENSE}"),
    ("odbl", "database", f"open database {LICENSE}"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "commons", f"open data commons attribution {LICENSE}"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{LICENSE}"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("nlod", "norwegian", f"norwegian {LICENSE} for open government data"),
    ("lal", "art", f"free art {LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {LICENSE}"),
    ("open-game", "game", f"open game {LICENSE}"),
]

# Rights statements that do not name a specific license.
STATEMENT_PATTERNS = [
    ("creative-commons", "commons", "creative commons"),
    (
        "public-domain",
        "domain",
        "(?:released|dedicated|placed|work is) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine", "(?:est|placée?) dans le domaine public"),
    ("public-domain", "dominio", "(?:está|encuentra) en el dominio público"),
    (
        "us-government-work",
        "government",
        "work of the (?:united states|u s) (?:federal )?government",
    ),
    ("crown-copyright", "crown", "crown copyright"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{NON_COMMERCIAL} (?:use|purposes) only",
    ),
    ("no-redistribution", "redistributed", r"may not be (?:\S+ ){0,6}redistributed"),
    (
        "no-data-mining",
        "mining",
        "including (?:those |rights )?for text and data mining",
    ),
]

# A higher-priority match suppresses matches contained in its span. At equal priority, the longer match is kept.
SIGNATURES = (
    *(
        Signature(*entry, priority=4, confidence=0.98)
        for entry in LICENSE_TEXT_PATTERNS
    ),
    *(Signature(*entry, priority=3, confidence=0.95) for entry in VERSION_PATTERNS),
    *(
        Signature(*entry, priority=2, confidence=0.85, pinned=True)
        for entry in FAMILY_PATTERNS
    ),
    *(Signature(*entry, priority=2, confidence=0.85) for entry in NAME_PATTERNS),
    *(Signature(*entry, priority=1, confidence=0.6) for entry in STATEMENT_PATTERNS),
)
