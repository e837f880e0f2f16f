"""Signature rules for license detection.

A signature is a regular expression matched against a text's lowercased words, joined by single spaces. Each line in
the lists below contains a label and a signature, with these shorthands:

- An UPPERCASE word is a keyword. The rule is evaluated only on texts that contain one of its keywords.
- ``license`` also matches the spelling ``licence``.
- ``#2`` matches the common spellings of version 2, and ``#2.1`` those of version 2.1.
- ``...`` matches up to twelve arbitrary words.
"""

import re
from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Precedence of a signature type. When two matches overlap, the higher priority wins."""

    HINT = 0
    NAME = 1
    VERSION = 2
    NOTICE = 3
    DECLARATION = 4


class Rule(NamedTuple):
    """A detection rule. Unlabeled rules only suppress other matches; base rule matches are always counted."""

    label: str | None
    pattern: str
    keywords: tuple[str, ...]
    priority: int
    confidence: float
    base: bool = False


# Phrases that are always counted, even when another match suppresses them.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_DECLARATIONS = """
mit: SPDX license identifier mit
mit-0: SPDX license identifier mit 0
apache-2.0: SPDX license identifier apache 2 0
bsd-2-clause: SPDX license identifier bsd 2 clause
bsd-3-clause: SPDX license identifier bsd 3 clause
gpl-2.0: SPDX license identifier gpl 2 0(?: only)?
gpl-2.0-or-later: SPDX license identifier gpl 2 0 or later
gpl-3.0: SPDX license identifier gpl 3 0(?: only)?
gpl-3.0-or-later: SPDX license identifier gpl 3 0 or later
lgpl-2.1: SPDX license identifier lgpl 2 1
lgpl-3.0: SPDX license identifier lgpl 3 0
agpl-3.0: SPDX license identifier agpl 3 0
mpl-2.0: SPDX license identifier mpl 2 0
epl-2.0: SPDX license identifier epl 2 0
isc: SPDX license identifier isc
zlib: SPDX license identifier zlib
unlicense: SPDX license identifier unlicense
: (?:not|never|no longer)(?: yet)? (?:in|part of) the public DOMAIN
: public DOMAIN name
: (?:not|never|no longer) (?:LICENSED|RELEASED|DISTRIBUTED) under (?:the |a )?(?:gnu )?(?:[al]?gpl|bsd|mit|mpl|apache)
: (?:COMPATIBLE|INCOMPATIBLE) with (?:the )?(?:gnu )?[al]?gpl
"""

_NOTICES = """
mit: permission is HEREBY granted free of charge to any person obtaining a copy of this software
mit: this permission notice shall be included in all copies or SUBSTANTIAL portions of the software
mit: (?:licensed|released|distributed|available|published) under (?:the terms of )?the MIT(?: license)?
x11: the name of the x CONSORTIUM shall not be used in advertising
ncsa: to DEAL with the software without restriction
apache-2.0: licensed under the APACHE #2
apache-2.0: licensed to the APACHE software foundation asf under one or more contributor license agreements
apache-2.0: APACHE org licenses license 2 0
apache-2.0: APACHE license version 2 0 january 2004
apache-1.1: products derived from this software may not be called APACHE
bsd: REDISTRIBUTION and use in source and binary forms with or without modification are permitted
bsd: REDISTRIBUTIONS in binary form must reproduce the above copyright notice
bsd: use of this source code is governed by a BSD style license
bsd-3-clause: neither the name of ... may be used to ENDORSE or promote products
bsd-4-clause: all ADVERTISING materials mentioning features or use of this software must display
0bsd: distribute this software for any purpose with or without fee is HEREBY granted
isc: distribute this software for any purpose with or without fee is HEREBY granted provided that the above
zlib: the origin of this software must not be MISREPRESENTED
zlib: ALTERED source versions must be plainly marked as such
bsl-1.0: permission is HEREBY granted free of charge to any person or organization obtaining a copy
bsl-1.0: BOOST org license 1 0 txt
postgresql: for any purpose without fee and without a written agreement is HEREBY granted
hpnd: its documentation for any purpose and without fee is HEREBY granted
gpl-2.0: GNU general public license as published by the free software foundation (?:either )?version 2
gpl-3.0: GNU general public license as published by the free software foundation (?:either )?version 3
gpl-2.0-or-later: GNU general public license as published by ... version 2 ... any later version
gpl-3.0-or-later: GNU general public license as published by ... version 3 ... any later version
gpl-2.0: GNU general public license version 2 june 1991
gpl-3.0: GNU general public license version 3 29 june 2007
gpl-2.0: GNU org licenses (?:old licenses )?gpl 2 0
gpl-3.0: GNU org licenses gpl 3 0
gpl: you should have received a copy of the GNU general public license along with
lgpl-2.0: GNU library general public license as published by ... version 2
lgpl-2.1: GNU lesser general public license as published by ... version 2 1
lgpl-3.0: GNU lesser general public license as published by ... version 3
agpl-3.0: AFFERO general public license as published by ... version 3
gfdl: permission is granted to copy distribute and or modify this document under the terms of the GNU
classpath-exception: designates this particular file as subject to the CLASSPATH exception
gcc-exception: additional permissions described in the GCC runtime library exception
fsf-all-permissive: copying and distribution of this file ... are permitted in any medium without ROYALTY
mpl-2.0: this source code form is subject to the terms of the MOZILLA public #2
mpl-2.0: MOZILLA org mpl 2 0
mpl-1.1: the contents of this file are subject to the MOZILLA public #1.1
epl-1.0: ECLIPSE org legal epl v10
epl-2.0: ECLIPSE org legal epl (?:2 0|v20)
cddl: CDDL header start
artistic: under the same terms as PERL(?: 5)? itself
openssl: software developed by the OPENSSL project for use in the openssl toolkit
php-3.01: subject to version 3 01 of the PHP license
unlicense: this is free and UNENCUMBERED software released into the public domain
cc0-1.0: CREATIVECOMMONS org publicdomain zero 1 0
cc0-1.0: has WAIVED all copyright and related or neighbou?ring rights
public-domain: CREATIVECOMMONS org publicdomain mark
public-domain: the author DISCLAIMS copyright to this source code
cc-by: CREATIVECOMMONS org licenses by
cc-by-sa: CREATIVECOMMONS org licenses by sa
cc-by-nd: CREATIVECOMMONS org licenses by nd
cc-by-nc: CREATIVECOMMONS org licenses by nc
cc-by-nc-sa: CREATIVECOMMONS org licenses by nc sa
cc-by-nc-nd: CREATIVECOMMONS org licenses by nc nd
odbl: OPENDATACOMMONS org licenses odbl
beerware: you can buy me a BEER in return
json: the software shall be used for good not EVIL
ofl-1.1: this FONT software is licensed under the sil open font #1.1
commons-clause: the license does not grant to you the right to SELL the software
proprietary: (?:UNAUTHORIZED|UNAUTHORISED) (?:copying|reproduction|distribution) ... is (?:strictly )?prohibited
proprietary: no part of this (?:publication|book|document|work|software) may be REPRODUCED
proprietary: may not be (?:REPRODUCED|REPUBLISHED|REDISTRIBUTED) ... without ... (?:permission|consent)
"""

_VERSIONS = """
apache-1.0: APACHE(?: software)? license #1
apache-1.1: APACHE(?: software)? license #1.1
apache-2.0: APACHE(?: software)? license #2
apache-2.0: APACHE #2 (?:license|licensed)
gpl-1.0: (?:GPL|GENERAL public) #1
gpl-2.0: (?:GPL|GENERAL public) #2|GPLV2|GPL2
gpl-3.0: (?:GPL|GENERAL public) #3|GPLV3|GPL3
gpl-2.0-or-later: (?:(?:GPL|GENERAL public) #2|GPLV2) or (?:any )?(?:later|newer|higher)
gpl-3.0-or-later: (?:(?:GPL|GENERAL public) #3|GPLV3) or (?:any )?(?:later|newer|higher)
lgpl-2.0: (?:LGPL|LIBRARY general public) #2|LGPLV2
lgpl-2.1: (?:LGPL|LESSER general public) #2.1|LGPLV2 1
lgpl-3.0: (?:LGPL|LESSER general public) #3|LGPLV3
agpl-1.0: (?:AGPL|AFFERO general public) #1
agpl-3.0: (?:AGPL|AFFERO (?:general public|gpl)) #3|AGPLV3
gfdl-1.1: (?:GFDL|free DOCUMENTATION license) #1.1
gfdl-1.2: (?:GFDL|free DOCUMENTATION license) #1.2
gfdl-1.3: (?:GFDL|free DOCUMENTATION license) #1.3
mpl-1.0: (?:MPL|MOZILLA public) #1
mpl-1.1: (?:MPL|MOZILLA public) #1.1
mpl-2.0: (?:MPL|MOZILLA public) #2|MPLV2
epl-1.0: (?:EPL|ECLIPSE public) #1.0
epl-2.0: (?:EPL|ECLIPSE public) #2.0
cddl-1.0: (?:CDDL|common DEVELOPMENT and distribution) #1
cddl-1.1: (?:CDDL|common DEVELOPMENT and distribution) #1.1
eupl-1.1: (?:EUPL|EUROPEAN union public) #1.1
eupl-1.2: (?:EUPL|EUROPEAN union public) #1.2
artistic-1.0: ARTISTIC license #1
artistic-2.0: ARTISTIC #2.0
afl-2.1: ACADEMIC free #2.1
afl-3.0: (?:AFL|ACADEMIC free) #3.0
osl-3.0: (?:OSL|open SOFTWARE license) #3
ecl-2.0: (?:ECL|EDUCATIONAL community) #2.0
lppl-1.3: (?:LPPL|LATEX project public) #1.3[abc]?
ofl-1.1: (?:OFL|open FONT) #1.1
cecill-2.1: CECILL #2.1
cecill-b: CECILL b
cecill-c: CECILL c
zpl-2.1: (?:ZPL|ZOPE public) #2.1
apsl-2.0: (?:APSL|APPLE public source) #2
mulanpsl-2.0: (?:MULANPSL|MULAN psl|MULAN permissive software) #2
busl-1.1: (?:BUSL|BUSINESS source) #1.1
elastic-2.0: ELASTIC license #2|ELV2
cdla-permissive: (?:CDLA|COMMUNITY data license agreement) permissive
cdla-sharing: (?:CDLA|COMMUNITY data license agreement) sharing
mit-0: MIT no attribution(?: license)?|MIT 0 license
0bsd: 0BSD|(?:zero clause BSD|BSD zero clause)(?: license)?
bsd-2-clause: BSD (?:2|two) clause|(?:2|two) clause BSD
bsd-2-clause: (?:simplified BSD|FREEBSD) license
bsd-3-clause: BSD (?:3|three) clause|(?:3|three) clause BSD
bsd-3-clause: (?:new|modified|revised) BSD license
bsd-3-clause-clear: BSD 3 clause clear|clear BSD license
bsd-4-clause: BSD (?:4|four) clause|(?:4|four) clause BSD|original BSD license
cc0-1.0: CC0|CC zero|creative COMMONS zero
cc-by: CC by [1-4] [05]|(?:under|license) (?:a |the )?CC by(?! sa| nc| nd)
cc-by-sa: CC by sa
cc-by-nd: CC by nd
cc-by-nc: CC by nc
cc-by-nc-sa: CC by nc sa
cc-by-nc-nd: CC by nc nd
cc-by: creative COMMONS attribution
cc-by-sa: creative COMMONS attribution share ?alike
cc-by-nd: creative COMMONS attribution no ?deriv(?:s|atives|ative works)
cc-by-nc: creative COMMONS attribution non ?commercial
cc-by-nc-sa: creative COMMONS attribution non ?commercial share ?alike
cc-by-nc-nd: creative COMMONS attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by: creative COMMONS (?:namensnennung|paternité|reconocimiento|atribución)
cc-by-sa: creative COMMONS namensnennung weitergabe unter gleichen bedingungen
cc-by-sa: creative COMMONS attribution partage dans les mêmes conditions
cc-by-sa: creative COMMONS (?:reconocimiento|atribución) compartir ?igual
cc-by-nc: creative COMMONS namensnennung nicht ?kommerziell
cc-by-nc: creative COMMONS (?:reconocimiento|atribución) no ?comercial
"""

_NAMES = """
mit: MIT (?:licence|licensed|style license|lizenz)|licen(?:ce|cia) MIT
mit: EXPAT license
x11: X11 license
apache: APACHE (?:licence|licensed|software license|lizenz)|licen(?:ce|cia) APACHE
gpl: GENERAL public licence|(?:gnu|under the) GPL|GPL (?:license|licensed)
gpl: licence PUBLIQUE générale|LICENCIA pública general
lgpl: (?:LESSER|LIBRARY) general public license|LGPL
agpl: AFFERO (?:general public license|gpl)|AGPL
gfdl: free DOCUMENTATION license|GFDL
bsd: BSD (?:license|licensed|style license|lizenz)
isc: ISC license
zlib: ZLIB(?: libpng)? license
libpng: LIBPNG license
bsl-1.0: BOOST software license
mpl: MOZILLA public license
npl: NETSCAPE public license
epl: ECLIPSE public license
bsd-3-clause: ECLIPSE distribution license
cpl: COMMON public license
cpal: common public ATTRIBUTION license
ipl: IBM public license
cddl: common DEVELOPMENT and distribution license
eupl: EUROPEAN union public license|EUPL
cecill: CECILL
artistic: (?:PERL|CLARIFIED) artistic license
afl: ACADEMIC free license
osl: open SOFTWARE license
ecl: EDUCATIONAL community license
upl: universal PERMISSIVE license
blueoak: blue OAK model license
ms-pl: MICROSOFT public license
ms-rl: MICROSOFT reciprocal license
ncsa: NCSA(?: open source)? license
psf: PYTHON software foundation license|PSF license
php: PHP license
ruby: RUBY license
postgresql: POSTGRESQL license
openssl: (?:OPENSSL|SSLEAY) license
openldap: OPENLDAP public license
sleepycat: SLEEPYCAT license
vim: VIM license
w3c: W3C (?:software |document )?(?:notice and |and document )?license
unicode: UNICODE(?: inc)? license
lppl: LATEX project public license
ofl: open FONT license|SIL ofl
zpl: ZOPE public license
apsl: APPLE public source license
nasa: NASA open source agreement
erlang: ERLANG public license
wtfpl: WTFPL
beerware: BEERWARE|BEER ware license
unlicense: the UNLICENSE|UNLICENSE org
odbl: open DATABASE license|ODBL
odc-by: open data COMMONS attribution|ODC by
pddl: public domain DEDICATION and license
ogl: open GOVERNMENT license
etalab: licence OUVERTE
dl-de: DATENLIZENZ deutschland
free-art: free ART license|licence art LIBRE
sspl: SERVER side public license|SSPL
busl: BUSINESS source license
elastic: ELASTIC license
polyform: POLYFORM (?:noncommercial|shield|strict|perimeter|small business|free trial)
commons-clause: COMMONS clause
hippocratic: HIPPOCRATIC license
openrail: OPENRAIL|RESPONSIBLE ai license
public-domain: (?:released|placed|dedicated|is|are) (?:in|into|to) the public DOMAIN
public-domain: GEMEINFREI|dans le DOMAINE public|de DOMINIO público
proprietary: PROPRIETARY and confidential|confidential and PROPRIETARY
eula: end user license AGREEMENT
"""

_HINTS = """
all-rights-reserved: all rights RESERVED
all-rights-reserved: alle rechte VORBEHALTEN
all-rights-reserved: tous DROITS réservés
all-rights-reserved: todos los (?:derechos|direitos) RESERVADOS
all-rights-reserved: tutti i diritti RISERVATI
creative-commons: creative COMMONS|some rights RESERVED
public-domain: public DOMAIN
non-commercial: for (?:personal and )?(?:non COMMERCIAL|NONCOMMERCIAL) (?:use|purposes) only
research-only: for (?:academic )?RESEARCH (?:use|purposes) only
"""

_SIGNATURE_GROUPS = (
    (_DECLARATIONS, Priority.DECLARATION, 1.0),
    (_NOTICES, Priority.NOTICE, 0.95),
    (_VERSIONS, Priority.VERSION, 0.85),
    (_NAMES, Priority.NAME, 0.7),
    (_HINTS, Priority.HINT, 0.4),
)


def parse_signature_rule(line: str, priority: int, confidence: float) -> Rule:
    """Parse a ``label: signature`` line into a rule, expanding this module's shorthands."""
    label, signature = line.split(": ", 1)
    keywords = tuple(
        sorted(
            {word.lower() for word in re.findall(r"\b\d*[A-Z][A-Z\d]*\b", signature)}
        )
    )
    if not keywords:
        raise ValueError(f"the signature {signature!r} has no keyword")

    def expand_version(match: re.Match) -> str:
        return f"(?: license)? (?:version |v ?)?{match[1]}" + (
            f" {match[2]}" if match[2] else "(?: 0)?"
        )

    pattern = re.sub(r" #(\d)(?:\.(\d))?", expand_version, signature.lower()).replace(
        " ...", "(?: [^ ]+){0,12}?"
    )
    return Rule(
        label or None,
        re.sub(r"\blicense\b", "licen[cs]e", pattern),
        keywords,
        priority,
        confidence,
    )


RULES = (
    *(
        Rule(label, phrase, ("license",), Priority.NAME, 0.7, base=True)
        for phrase, label in BASE_PHRASES.items()
    ),
    *(
        parse_signature_rule(line, *args)
        for lines, *args in _SIGNATURE_GROUPS
        for line in lines.strip().splitlines()
    ),
)
