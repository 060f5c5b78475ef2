"""Signature rules for licence texts, notices and references.

Rules are regular expressions over a text's lower-cased words joined by single
spaces, so "Version 2.0" reads ``version 2 0``. Each licence below is written as
label | keywords | name pattern | identifier pattern; every licence gives one
rule per kind of mention in ``MENTIONS``. Whatever a pattern matches must contain
one of the keywords, since other texts skip the rule. Distinctive sentences of full licence
texts are listed after them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

V = "(?:v|version )?"

LICENSES = rf"""
0bsd | bsd | (?:bsd zero clause|zero clause bsd|0 clause bsd) license | 0bsd
afl-3.0 | academic afl | academic free license(?: {V}3(?: 0)?)? | afl 3 0
agpl-3.0 | affero agpl | (?:gnu )?affero general public license(?: {V}3(?: 0)?)? | agpl 3 0(?: only| or later)?
apache-1.1 | apache | apache (?:software )?license {V}1 1 | apache 1 1
apache-2.0 | apache | apache (?:software )?license {V}2(?: 0)? | apache 2 0
apsl-2.0 | apple apsl | apple public source license(?: {V}2(?: 0)?)? | apsl 2 0
artistic-1.0 | artistic | artistic license {V}1(?: 0)? | artistic 1 0(?: perl| cl8)?
artistic-2.0 | artistic | artistic license {V}2(?: 0)? | artistic 2 0
beerware | beer beerware | (?:the )?beer ?ware license | beerware
blueoak-1.0.0 | oak blueoak | blue oak model license | blueoak 1 0 0
bsd-2-clause | bsd freebsd | (?:(?:simplified|2 clause|two clause) bsd|bsd (?:2|two) clause|freebsd) license | bsd 2 clause
bsd-3-clause | bsd | (?:(?:new|modified|revised|3 clause|three clause) bsd|bsd (?:3|three) clause) license | bsd 3 clause
bsd-4-clause | bsd | (?:(?:original|4 clause|four clause) bsd|bsd (?:4|four) clause) license | bsd 4 clause
bsd | bsd | bsd (?:style )?license | bsd
bsl-1.0 | boost bsl | boost software license(?: {V}1(?: 0)?)? | bsl 1 0
busl-1.1 | business busl | business source license(?: {V}1 1)? | busl 1 1
cc0-1.0 | cc0 creative | (?:creative commons (?:zero|cc0)|cc0)(?: 1 0)?(?: universal)?(?: license| public domain dedication)? | cc0 1 0
cc-by-2.0 | cc creative | (?:creative commons attribution|cc by) {V}2 0(?: generic)?(?: license)? | cc by 2 0
cc-by-3.0 | cc creative | (?:creative commons attribution|cc by) {V}3 0(?: unported)?(?: license)? | cc by 3 0
cc-by-4.0 | cc creative | (?:creative commons attribution|cc by) {V}4 0(?: international)?(?: license)? | cc by 4 0
cc-by-sa-3.0 | cc creative | (?:creative commons attribution share ?alike|cc by sa) {V}3 0(?: unported)?(?: license)? | cc by sa 3 0
cc-by-sa-4.0 | cc creative | (?:creative commons attribution share ?alike|cc by sa) {V}4 0(?: international)?(?: license)? | cc by sa 4 0
cc-by-nc-4.0 | cc creative | (?:creative commons attribution non ?commercial|cc by nc) {V}4 0(?: international)?(?: license)? | cc by nc 4 0
cc-by-nd-4.0 | cc creative | (?:creative commons attribution no ?deriv(?:ative)?s|cc by nd) {V}4 0(?: international)?(?: license)? | cc by nd 4 0
cc-by-nc-sa-4.0 | cc creative | (?:creative commons attribution non ?commercial share ?alike|cc by nc sa) {V}4 0(?: international)?(?: license)? | cc by nc sa 4 0
cc-by-nc-nd-4.0 | cc creative | (?:creative commons attribution non ?commercial no ?deriv(?:ative)?s|cc by nc nd) {V}4 0(?: international)?(?: license)? | cc by nc nd 4 0
cc | cc creative | creative commons(?: [a-z]+){{0,4}} license | cc by
cddl-1.0 | common cddl | common development and distribution license(?: {V}1(?: 0)?)? | cddl 1 0
cddl-1.1 | common cddl | common development and distribution license {V}1 1 | cddl 1 1
cecill-2.1 | cecill | cecill(?: free software)? license(?: agreement)?(?: {V}2 1)? | cecill 2 1
cpal-1.0 | common cpal | common public attribution license(?: {V}1(?: 0)?)? | cpal 1 0
cpl-1.0 | common cpl | common public license(?: {V}1(?: 0)?)? | cpl 1 0
curl | curl | curl license | curl
ecl-2.0 | educational ecl | educational community license(?: {V}2(?: 0)?)? | ecl 2 0
elastic-2.0 | elastic | elastic license(?: {V}2(?: 0)?)? | elastic 2 0
epl-1.0 | eclipse epl | eclipse public license {V}1(?: 0)? | epl 1 0
epl-2.0 | eclipse epl | eclipse public license {V}2(?: 0)? | epl 2 0
epl | eclipse epl | eclipse public license | epl
eupl-1.2 | european eupl | european union public licen[cs]e(?: {V}1 2)? | eupl 1 2
gfdl-1.3 | documentation gfdl | (?:gnu )?free documentation license(?: {V}1 3)? | gfdl 1 3(?: only| or later)?
gpl-1.0 | gpl general | (?:gnu )?(?:general public license|gpl) {V}1(?: 0)? | gpl 1 0(?: only| or later)?
gpl-2.0 | gpl general | (?:gnu )?(?:general public license|gpl) {V}2(?: 0)? | gpl 2 0(?: only| or later)?
gpl-3.0 | gpl general | (?:gnu )?(?:general public license|gpl) {V}3(?: 0)? | gpl 3 0(?: only| or later)?
gpl | gpl general | (?:gnu general public license|gnu gpl|gpl license) | gpl
hpnd | historical hpnd | historical permission notice and disclaimer | hpnd
ipl-1.0 | ibm ipl | ibm public license(?: {V}1(?: 0)?)? | ipl 1 0
isc | isc | isc license | isc
json | json | json license | json
lgpl-2.0 | lgpl library | (?:gnu )?library (?:general public license|gpl)(?: {V}2(?: 0)?)? | lgpl 2 0(?: only| or later)?
lgpl-2.1 | lgpl lesser | (?:gnu )?(?:lesser (?:general public license|gpl)|lgpl) {V}2 1 | lgpl 2 1(?: only| or later)?
lgpl-3.0 | lgpl lesser | (?:gnu )?(?:lesser (?:general public license|gpl)|lgpl) {V}3(?: 0)? | lgpl 3 0(?: only| or later)?
lgpl | lgpl lesser | (?:gnu )?(?:lesser general public license|lgpl license) | lgpl
libpng | libpng | libpng license(?: {V}2)? | libpng(?: 2 0)?
lppl-1.3c | latex lppl | latex project public license(?: {V}1 3c?)? | lppl 1 3c
mit-0 | mit attribution | mit no attribution license | mit 0
mit | mit expat | (?:mit|mit x11|expat) license | mit
mpl-1.1 | mozilla mpl | mozilla public license {V}1 1 | mpl 1 1
mpl-2.0 | mozilla mpl | mozilla public license {V}2(?: 0)? | mpl 2 0
mpl | mozilla mpl | mozilla public license | mpl
ms-pl | microsoft ms | microsoft public license | ms pl
ms-rl | microsoft ms | microsoft reciprocal license | ms rl
mulan-2.0 | mulan mulanpsl | mulan (?:permissive software license|psl)(?: {V}2(?: 0)?)? | mulanpsl 2 0
ncsa | illinois ncsa | (?:university of illinois ncsa open source|ncsa) license | ncsa
odbl-1.0 | database odbl | open (?:data commons open )?database license(?: {V}1(?: 0)?)? | odbl 1 0
ofl-1.1 | font ofl | (?:sil )?open font license(?: {V}1 1)? | ofl 1 1
openssl | openssl | openssl license | openssl
osl-3.0 | osl open | open software license(?: {V}3(?: 0)?)? | osl 3 0
php-3.01 | php | php license(?: {V}3 01)? | php 3 01
postgresql | postgresql | postgresql license | postgresql
psf-2.0 | python psf | (?:python software foundation|psf) license(?: {V}2)? | (?:psf|python) 2 0
qpl-1.0 | qpl public | q public license(?: {V}1(?: 0)?)? | qpl 1 0
rpl-1.5 | reciprocal rpl | reciprocal public license(?: {V}1 5)? | rpl 1 5
ruby | ruby | ruby license | ruby
sspl-1.0 | server sspl | server side public license(?: {V}1)? | sspl 1 0
unicode | unicode | unicode license(?: {V}3)? | unicode (?:3 0|dfs 2016)
unlicense | unlicense | (?:the )?unlicense(?: license)? | unlicense
upl-1.0 | universal upl | universal permissive license(?: {V}1(?: 0)?)? | upl 1 0
vim | vim | vim license | vim
w3c | w3c | w3c software(?: notice)?(?: and)? license | w3c
wtfpl | wtfpl want | (?:wtfpl|do what the f[a-z]+ you want to public license) | wtfpl
zlib | zlib | zlib(?: libpng)? license | zlib
zpl-2.1 | zope zpl | zope public license(?: {V}2 1)? | zpl 2 1
"""

GRANTED = "(?:licensed|released|distributed|available|published|provided|covered)"
TERMS = "(?:the )?(?:terms of )?(?:the )?"
# Identifiers that first of all name a program or format: "available under Ruby 1.9" is no notice.
PROGRAMS = "(?:curl|json|openssl|php|postgresql|python|ruby|unicode|vim)"

# Kind of mention: priority, how certain it is, and the rule built from name (n) or identifier (i).
MENTIONS = {
    "tag": (4, 1.0, r"spdx license identifier {i}"),
    "notice": (
        3,
        0.95,
        f"{GRANTED} (?:under|by) {TERMS}{{n}}|licensed under {TERMS}{{i}}|{GRANTED} under {TERMS}(?!{PROGRAMS} ){{i}}",
    ),
    "link": (2, 0.9, r"(?:opensource org|spdx org|gnu org|creativecommons org|apache org) licen[sc]es? {i}"),
    "name": (1, 0.6, r"{n}"),
}

# Sentences that identify a full licence text: label | keywords | pattern.
TEXTS = r"""
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsl-1.0 | hereby | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
zlib | warranty | this software is provided as is without any express or implied warranty in no event will the authors be held liable
unlicense | unencumbered | this is free and unencumbered software released into the public domain
gpl | redistribute | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | redistribute | this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
agpl-3.0 | affero | under the terms of the gnu affero general public license as published by the free software foundation
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
apache-1.1 | apache | redistribution if any must include the following acknowledge?ment this product includes software developed by the apache software foundation
apache-2.0 | contributor | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce
artistic-1.0 | artistic | such that the copyright holder maintains some semblance of artistic control
artistic-2.0 | package | this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
agpl-3.0 | affero | the gnu affero general public license is a free copyleft license for software and other kinds of works
beerware | beer | you think this stuff is worth it you can buy (?:me|us) a beer
blueoak-1.0.0 | everyone | this license gives everyone as much permission to work with this software as possible
bsd-3-clause | endorse | neither the names? of(?: [a-z]+){1,12} may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
busl-1.1 | licensor | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
cc0-1.0 | affirmer | affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders all of affirmer s copyright and related rights
cc-by-4.0 | creative | terms and conditions of this creative commons attribution 4 0 international public license
cc-by-sa-4.0 | creative | terms and conditions of this creative commons attribution sharealike 4 0 international public license
cc-by-nc-4.0 | creative | terms and conditions of this creative commons attribution noncommercial 4 0 international public license
cddl-1.0 | common | the contents of this file are subject to the terms of the common development and distribution license
elastic-2.0 | licensor | the licensor grants you a non exclusive royalty free worldwide non sublicensable non transferable license to use copy distribute make available and prepare derivative works of the software
epl-1.0 | eclipse | made available under the terms of the eclipse public license (?:v|v |version )?1 0
epl-2.0 | eclipse | made available under the terms of the eclipse public license (?:v|v |version )?2 0
epl | eclipse | the accompanying program is provided under the terms of this eclipse public license
eupl-1.2 | european | this european union public licence the eupl applies to the work
gfdl-1.3 | manual | the purpose of this license is to make a manual textbook or other functional and useful document free
gpl-2.0 | freedom | the licenses for most software are designed to take away your freedom to share and change it
gpl-2.0 | general | gnu general public license as published by the free software foundation (?:either )?version 2
gpl-3.0 | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
gpl-3.0 | general | gnu general public license as published by the free software foundation (?:either )?version 3
hpnd | hereby | permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted
json | evil | the software shall be used for good not evil
lgpl-2.1 | lesser | this license the lesser general public license applies to some specially designated software packages
lgpl-3.0 | lesser | this version of the gnu lesser general public license incorporates the terms and conditions of version 3
lppl-1.3c | latex | distributed and or modified under the conditions of the latex project public license
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
ms-pl | contributor | each contributor grants you a non exclusive worldwide royalty free copyright license to reproduce its contribution
mulan-2.0 | mulan | you can use this software according to the terms and conditions of the mulan psl v2
ncsa | deal | to deal with the software without restriction including without limitation the rights to use
odbl-1.0 | database | the licensor grants to you a worldwide royalty free non exclusive terminable but only under section 9 license to use the database
ofl-1.1 | font | the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects
openssl | openssl | redistributions of any form whatsoever must retain the following acknowledgment this product includes software developed by the openssl project
postgresql | agreement | for any purpose without fee and without a written agreement is hereby granted provided that the above copyright notice and this paragraph
psf-2.0 | python | psf is making python available to licensee on an as is basis
sspl-1.0 | service | you must make the service source code available via network download to everyone at no charge under the terms of this license
unicode | unicode | permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
upl-1.0 | condition | subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software associated documentation
vim | vim | there are no restrictions on distributing unmodified copies of vim except that they must include this license text
w3c | royalty | with or without modification for any purpose and without fee or royalty is hereby granted
wtfpl | verbatim | copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
public-domain | domain | (?:released|placed|dedicated)(?: in)?(?:to| to) the public domain
proprietary | rights | all rights reserved(?: [a-z]+){0,12} (?:confidential|proprietary)
"""
TEXT_PRIORITY, TEXT_CERTAINTY = 5, 1.0


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: tuple[bytes, ...]
    priority: int
    certainty: float
    pattern: re.Pattern[bytes]


def _rule(label: str, keywords: str, priority: int, certainty: float, pattern: str) -> Rule:
    words = tuple(k.encode() for k in keywords.split())
    return Rule(label, words, priority, certainty, re.compile(rf"(?<= )(?:{pattern})(?= )".encode()))


def rules() -> list[Rule]:
    """All rules, highest priority first; in the order written within one priority."""
    found = []
    for line in LICENSES.strip().splitlines():
        label, keywords, name, identifier = (x.strip() for x in line.split(" | "))
        for priority, certainty, form in MENTIONS.values():
            pattern = form.replace("{n}", f"(?:{name})").replace("{i}", f"(?:{identifier})")
            found.append(_rule(label, keywords, priority, certainty, pattern))
    for line in TEXTS.strip().splitlines():
        label, keywords, pattern = (x.strip() for x in line.split(" | "))
        found.append(_rule(label, keywords, TEXT_PRIORITY, TEXT_CERTAINTY, pattern))
    return sorted(found, key=lambda r: -r.priority)
