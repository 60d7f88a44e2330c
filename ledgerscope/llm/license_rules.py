"""Signatures of licences: what their texts, notices and names look like.

A signature is a regular expression over lower-case words with one space between
them.  The word in braces is its keyword: the expression is tried only where
that word occurs.  Kinds are ordered by how much they say.
"""

from __future__ import annotations

from typing import NamedTuple

# From a sentence of the licence itself down to a mere mention of its name.
KINDS = ("text", "tag", "notice", "name")

SIGNATURES = """
text mit permission is hereby granted free of charge to any person obtaining a copy of this {software} and associated documentation files
text mit use copy modify merge publish distribute {sublicense} and or sell copies of the software
text mit-0 permission is hereby granted free of charge to any person obtaining a copy of this {software} and associated documentation files the software to deal in the software without restriction
text isc permission to use copy modify and or distribute this {software} for any purpose with or without fee is hereby granted
text 0bsd permission to use copy modify and or distribute this {software} for any purpose with or without fee is hereby granted the software is provided
text bsd {redistribution} and use in source and binary forms with or without modification are permitted
text bsd {redistributions} of source code must retain the above copyright notice
text bsd {redistributions} in binary form must reproduce the above copyright notice
text bsd-3-clause nor the names of (?:its|their|any) {contributors} may be used to endorse or promote
text bsd-4-clause all {advertising} materials mentioning features or use of this software must display the following acknowledge?ment
text apache-2.0 unless required by applicable law or agreed to in writing software distributed under the {license} is distributed on an as is basis
text apache-2.0 you may not use this file except in {compliance} with the license
text apache-1.1 this product includes software developed by the {apache} software foundation
text gpl this program is free software you can {redistribute} it and or modify it under the terms of the gnu general public license
text gpl you should have received a copy of the {gnu} general public license along with this program
text lgpl this library is free software you can {redistribute} it and or modify it under the terms of the gnu lesser general public license
text lgpl you should have received a copy of the {gnu} (?:lesser|library) general public license along with this library
text agpl you should have received a copy of the {gnu} affero general public license along with this program
text fdl permission is granted to copy distribute and or modify this document under the terms of the {gnu} free documentation license
text mpl-2.0 this source code form is subject to the terms of the {mozilla} public license v 2 0
text mpl-1.1 the contents of this file are subject to the {mozilla} public license version 1 1
text epl-1.0 this program and the accompanying materials are made available under the terms of the {eclipse} public license v ?1 0
text epl-2.0 this program and the accompanying materials are made available under the terms of the {eclipse} public license 2 0
text cddl the contents of this file are subject to the terms of the common development and distribution {license}
text unlicense this is free and {unencumbered} software released into the public domain
text unlicense anyone is free to copy modify publish use compile sell or distribute this {software}
text zlib altered source versions must be plainly marked as such and must not be {misrepresented} as being the original software
text zlib this {software} is provided as is without any express or implied warranty in no event will the authors be held liable
text boost-1.0 permission is hereby granted free of charge to any person or organization obtaining a copy of the {software} and accompanying documentation
text openssl this product includes software developed by the {openssl} project
text postgresql permission to use copy modify and distribute this {software} and its documentation for any purpose without fee and without a written agreement is hereby granted
text cc0-1.0 the person who associated a work with this deed has {dedicated} the work to the public domain
text proprietary unauthori[sz]ed copying of this file via any medium is strictly {prohibited}
notice apache-2.0 licensed under the {apache} license version 2 0
notice apache-2.0 {apache} org licenses license 2 0
notice apache (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?{apache} license
notice mit (?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?(?:mit|expat|x11) {license}
notice mit this (?:project|software|package|work|code) is mit {licensed}
notice mit {opensource} org licenses mit
notice mit-0 (?:licensed|released) under (?:the )?mit no attribution {license}
notice isc (?:licensed|released|distributed) under (?:the )?(?:terms of )?(?:the )?{isc} licen[cs]e
notice bsd (?:licensed|released|distributed|available) under (?:the |a )?(?:terms of )?(?:the |a )?(?:new |modified |revised |simplified )?{bsd}(?: style)? licen[cs]e
notice bsd-2-clause (?:licensed|released|distributed) under (?:the )?(?:2|two) clause {bsd} licen[cs]e
notice bsd-3-clause (?:licensed|released|distributed) under (?:the )?(?:3|three) clause {bsd} licen[cs]e
notice gpl (?:licensed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?{gpl}
notice gpl (?:licensed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?{gnu} general public license
notice gpl-2.0 {gnu} general public license (?:as published by the free software foundation )?(?:version|v) ?2
notice gpl-3.0 {gnu} general public license (?:as published by the free software foundation )?(?:version|v) ?3
notice gpl-2.0 {gnu} org licenses (?:old licenses )?gpl 2 0
notice gpl-3.0 {gnu} org licenses gpl 3 0
notice lgpl (?:licensed|released|distributed) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?{lgpl}
notice lgpl-2.1 {gnu} (?:lesser|library) general public license (?:version|v) ?2 1
notice lgpl-3.0 {gnu} lesser general public license (?:version|v) ?3
notice lgpl {gnu} org licenses (?:old licenses )?lgpl
notice agpl (?:licensed|released|distributed) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?{agpl}
notice agpl-3.0 {gnu} affero general public license (?:version|v) ?3
notice agpl-3.0 {gnu} org licenses agpl
notice fdl (?:licensed|released|available) under (?:the )?(?:terms of )?(?:the )?{gnu} free documentation license
notice mpl-2.0 (?:licensed|released|distributed) under (?:the )?(?:terms of )?(?:the )?{mozilla} public license (?:version |v )?2 0
notice mpl-2.0 {mozilla} org mpl 2 0
notice mpl (?:licensed|released|distributed) under (?:the )?(?:terms of )?(?:the )?{mpl}
notice epl (?:licensed|released|distributed) under (?:the )?(?:terms of )?(?:the )?{eclipse} public license
notice epl-2.0 {eclipse} org legal epl (?:v )?2 0
notice epl-1.0 {eclipse} org legal epl v10
notice edl {eclipse} distribution license v ?1 0
notice cc0-1.0 {creativecommons} org publicdomain zero 1 0
notice public-domain {creativecommons} org publicdomain mark 1 0
notice cc-by {creativecommons} org licenses by [1-4] [05]
notice cc-by-sa {creativecommons} org licenses by sa [1-4] [05]
notice cc-by-nd {creativecommons} org licenses by nd [1-4] [05]
notice cc-by-nc {creativecommons} org licenses by nc [1-4] [05]
notice cc-by-nc-sa {creativecommons} org licenses by nc sa [1-4] [05]
notice cc-by-nc-nd {creativecommons} org licenses by nc nd [1-4] [05]
notice cc-by {cc} by [1-4] [05]
notice cc-by-sa {cc} by sa [1-4] [05]
notice cc-by-nd {cc} by nd [1-4] [05]
notice cc-by-nc {cc} by nc [1-4] [05]
notice cc-by-nc-sa {cc} by nc sa [1-4] [05]
notice cc-by-nc-nd {cc} by nc nd [1-4] [05]
notice cc (?:licensed|released|published|available) under (?:a |the )?{creative} commons
notice unlicense {unlicense} org
notice wtfpl {wtfpl} net
notice boost-1.0 distributed under the {boost} software license version 1 0
notice boost-1.0 {boost} org license 1 0
notice zlib (?:licensed|released|distributed) under (?:the )?{zlib}(?: libpng)? licen[cs]e
notice artistic-2.0 (?:licensed|released|distributed) under (?:the )?(?:terms of )?(?:the )?{artistic} license (?:version )?2 0
notice perl you can {redistribute} it and or modify it under the same terms as perl itself
notice php this source file is subject to version 3 01 of the {php} license
notice python-2.0 licensed to (?:the )?psf under a {contributor} agreement
notice ofl-1.1 this font software is licensed under the {sil} open font license version 1 1
notice eupl (?:licensed|released) under (?:the )?{eupl}
notice ms-pl (?:licensed|released) under (?:the )?{microsoft} public license
notice odbl made available under the open {database} license
notice pddl made available under the public domain {dedication} and license
notice elastic-2.0 licensed under the {elastic} license(?: 2 0)?
notice sspl licensed under the server side public {license}
notice busl-1.1 use of this software is governed by the business source {license}
notice proprietary {confidential} and proprietary
notice proprietary all rights {reserved}
notice public-domain (?:released|placed|dedicated) (?:in|into|to) the public {domain}
name mit mit {license}
name mit mit {licence}
name mit mit {lizenz}
name mit expat {license}
name mit-0 mit no attribution {license}
name x11 x11 {license}
name isc {isc} licen[cs]e
name apache apache {license}
name apache apache {licence}
name apache apache {lizenz}
name apache-2.0 apache {license} (?:version |v ?)?2(?: 0)?
name apache-1.1 {apache} software license (?:version )?1 1
name bsd {bsd} licen[cs]e
name bsd {bsd} lizenz
name bsd-2-clause (?:simplified|freebsd) {bsd} licen[cs]e
name bsd-2-clause {bsd} 2 clause
name bsd-3-clause (?:new|modified|revised) {bsd} licen[cs]e
name bsd-3-clause {bsd} 3 clause
name bsd-4-clause original {bsd} licen[cs]e
name bsd-4-clause {bsd} 4 clause
name gpl general public {license}
name gpl general public {licence}
name gpl {gnu} gpl
name gpl licence publique générale {gnu}
name gpl licencia pública general de {gnu}
name gpl-2.0 {gpl} ?(?:version |v ?)?2(?: 0)?
name gpl-3.0 {gpl} ?(?:version |v ?)?3(?: 0)?
name gpl-2.0 {gplv2}
name gpl-3.0 {gplv3}
name lgpl (?:gnu )?(?:lesser|library) general public {license}
name lgpl {gnu} lgpl
name lgpl-2.1 {lgpl} ?(?:version |v ?)?2 1
name lgpl-3.0 {lgpl} ?(?:version |v ?)?3(?: 0)?
name lgpl-3.0 {lgplv3}
name agpl (?:gnu )?affero general public {license}
name agpl-3.0 {agpl} ?(?:version |v ?)?3(?: 0)?
name agpl-3.0 {agplv3}
name fdl (?:gnu )?free documentation {license}
name fdl {gfdl}
name mpl {mozilla} public licen[cs]e
name mpl-1.1 {mpl} ?(?:version |v ?)?1 1
name mpl-2.0 {mpl} ?(?:version |v ?)?2 0
name epl {eclipse} public licen[cs]e
name epl-1.0 {epl} ?(?:version |v ?)?1 0
name epl-2.0 {epl} ?(?:version |v ?)?2 0
name edl {eclipse} distribution licen[cs]e
name cddl common development and distribution {license}
name cddl {cddl}
name cpl common public {license}
name ipl ibm public {license}
name apl adaptive public {license}
name apsl apple public source {license}
name cc0-1.0 {cc0}
name cc0-1.0 creative commons {zero}
name cc {creative} commons licen[cs]e
name cc {creative} commons lizenz
name cc licence {creative} commons
name cc licencia {creative} commons
name cc-by {creative} commons attribution
name cc-by-sa {creative} commons attribution share ?alike
name cc-by-nd {creative} commons attribution no ?deriv(?:s|atives|ative works)
name cc-by-nc {creative} commons attribution non ?commercial
name cc-by-nc-sa {creative} commons attribution non ?commercial share ?alike
name cc-by-nc-nd {creative} commons attribution non ?commercial no ?deriv(?:s|atives|ative works)
name unlicense the {unlicense}
name wtfpl {wtfpl}
name boost-1.0 {boost} software licen[cs]e
name zlib {zlib}(?: libpng)? licen[cs]e
name libpng {libpng} licen[cs]e
name artistic {artistic} licen[cs]e
name openssl {openssl} licen[cs]e
name php {php} licen[cs]e
name python python (?:software foundation )?{license}
name ruby ruby {license}
name postgresql {postgresql} licen[cs]e
name ofl {sil} open font licen[cs]e
name eupl european union public {licence}
name ms-pl {microsoft} public licen[cs]e
name ms-rl {microsoft} reciprocal licen[cs]e
name odbl open {database} licen[cs]e
name odc-by open data commons {attribution} licen[cs]e
name elastic {elastic} licen[cs]e
name sspl server side public {license}
name busl business source {license}
name beerware {beerware}
name json {json} licen[cs]e
name ncsa {ncsa} open source licen[cs]e
name osl-3.0 open software {license} 3 0
name afl-3.0 academic free {license} 3 0
name vim {vim} licen[cs]e
name w3c {w3c} software (?:notice and )?licen[cs]e
name ogl open government {licence}
"""

# Short identifiers that source files name in a licence tag.
TAGS = """
0BSD AFL-3.0 AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 Artistic-1.0 Artistic-2.0 BlueOak-1.0.0
BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1 CC-BY-3.0 CC-BY-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-BY-NC-4.0
CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0 CC-BY-ND-4.0 CC0-1.0 CDDL-1.0 CECILL-2.1 CPL-1.0 ECL-2.0 EPL-1.0 EPL-2.0
EUPL-1.2 GFDL-1.3 GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1
LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL
MulanPSL-2.0 NCSA ODbL-1.0 OFL-1.1 OpenSSL OSL-3.0 PHP-3.01 PostgreSQL Python-2.0 Ruby SSPL-1.0 Unlicense UPL-1.0
Vim W3C WTFPL X11 Zlib ZPL-2.1
"""


class Rule(NamedTuple):
    """One signature; of rules of one kind, the one with the smaller number comes first."""

    number: int
    rank: int
    kind: str
    label: str
    keyword: str
    pattern: str


def licence_rules() -> list[Rule]:
    """All signatures, with one more for each licence tag."""
    lines = [line.split(" ", 2) for line in SIGNATURES.strip().splitlines()]
    for tag in TAGS.split():
        words = tag.lower().replace("-", " ").replace(".", " ")
        lines.append(["tag", tag.lower(), f"spdx license {{identifier}} {words}"])
    return [
        Rule(number, KINDS.index(kind), kind, label, pattern[pattern.index("{") + 1 : pattern.index("}")], pattern)
        for number, (kind, label, pattern) in enumerate(lines)
    ]
