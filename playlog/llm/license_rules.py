"""The signature rules of the license scan.

Rules read normalised text: lower case, words of letters and digits with one
space between them, so "Apache-2.0" reads "apache 2 0".  Each rule has words
that a text must contain before its pattern is tried.
"""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

#: Ranks of rules.  A finding inside a longer one of the same or a stronger rank is dropped.
TEXT, NAME, HINT = range(3)
STRENGTH = {TEXT: 1.0, NAME: 0.8, HINT: 0.3}

#: Label (the lower-case SPDX identifier); a word that its names contain; the pattern of its names.
LICENSES = r"""
0bsd | bsd | (?:bsd zero clause|zero clause bsd|0 clause bsd) license
afl-3.0 | academic | academic free license(?: v| version)?(?: 3 0)?
agpl-3.0 | affero | (?:gnu )?affero general public license(?: v| version)? ?3(?: 0)?
agpl-1.0 | affero | affero general public license(?: v| version)? ?1(?: 0)?
aladdin | aladdin | aladdin free public license
apache-1.0 | apache | apache (?:software )?license(?: v| version)? ?1 0
apache-1.1 | apache | apache (?:software )?license(?: v| version)? ?1 1
apache-2.0 | apache | apache (?:software )?license(?: v| version)? ?2(?: 0)?
apsl-2.0 | apple | apple public source license(?: v| version)?(?: 2 0)?
artistic-1.0 | artistic | artistic license(?: v| version)? ?1 0
artistic-2.0 | artistic | artistic license(?: v| version)? ?2 0
beerware | beer | beer ?ware license
blueoak-1.0.0 | blue | blue oak model license(?: 1 0 0)?
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd) license
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd) license
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd) license
bsl-1.0 | boost | boost software license(?: v| version)?(?: 1 0)?
busl-1.1 | business | business source license(?: v| version)?(?: 1 1)?
cal-1.0 | cryptographic | cryptographic autonomy license(?: 1 0)?
catosl-1.1 | computer | computer associates trusted open source license(?: 1 1)?
cc-by-1.0 | cc by | cc by 1 0
cc-by-2.0 | cc by | cc by 2 0
cc-by-2.5 | cc by | cc by 2 5
cc-by-3.0 | cc by | cc by 3 0
cc-by-4.0 | cc by | cc by 4 0
cc-by-4.0 | creative commons | creative commons attribution(?: 4 0)?(?: international)?(?: public)? license
cc-by-sa-2.0 | cc by | cc by sa 2 0
cc-by-sa-2.5 | cc by | cc by sa 2 5
cc-by-sa-3.0 | cc by | cc by sa 3 0
cc-by-sa-4.0 | cc by | cc by sa(?: 4 0)?
cc-by-sa-3.0 | creative commons | creative commons attribution sharealike 3 0(?: unported)?(?: license)?
cc-by-sa-4.0 | creative commons | creative commons attribution sharealike(?: 4 0)?(?: international)?(?: public)?(?: license)?
cc-by-nc-3.0 | cc by | cc by nc 3 0
cc-by-nc-4.0 | cc by | cc by nc(?: 4 0)?
cc-by-nc-4.0 | creative commons | creative commons attribution noncommercial(?: 4 0)?(?: international)?(?: public)?(?: license)?
cc-by-nc-sa-3.0 | cc by | cc by nc sa 3 0
cc-by-nc-sa-4.0 | cc by | cc by nc sa(?: 4 0)?
cc-by-nc-sa-4.0 | creative commons | creative commons attribution noncommercial sharealike(?: 4 0)?(?: international)?(?: public)?(?: license)?
cc-by-nd-3.0 | cc by | cc by nd 3 0
cc-by-nd-4.0 | cc by | cc by nd(?: 4 0)?
cc-by-nd-4.0 | creative commons | creative commons attribution no ?derivatives(?: 4 0)?(?: international)?(?: public)?(?: license)?
cc-by-nc-nd-3.0 | cc by | cc by nc nd 3 0
cc-by-nc-nd-4.0 | cc by | cc by nc nd(?: 4 0)?
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | creative commons | creative commons zero(?: v| version)?(?: 1 0)?(?: universal)?
cc-pdm-1.0 | creative commons | creative commons public domain mark(?: 1 0)?
cddl-1.0 | common | common development and distribution license(?: v| version)?(?: 1 0)?
cddl-1.1 | common | common development and distribution license(?: v| version)? ?1 1
cecill-2.1 | cecill | cecill (?:free software )?license(?: agreement)?(?: v| version)?(?: 2 1)?
cpal-1.0 | common | common public attribution license(?: v| version)?(?: 1 0)?
cpl-1.0 | common | common public license(?: v| version)?(?: 1 0)?
ecl-2.0 | educational | educational community license(?: v| version)?(?: 2 0)?
elastic-2.0 | elastic | elastic license(?: v| version)?(?: ?2 0)?
epl-1.0 | eclipse | eclipse public license(?: v| version)? ?1 0
epl-2.0 | eclipse | eclipse public license(?: v| version)? ?2 0
eupl-1.1 | european | european union public licen[cs]e(?: v| version)? ?1 1
eupl-1.2 | european | european union public licen[cs]e(?: v| version)?(?: ?1 2)?
fsfap | fsf | fsf all permissive license
gfdl-1.2 | documentation | (?:gnu )?free documentation license(?: v| version)? ?1 2
gfdl-1.3 | documentation | (?:gnu )?free documentation license(?: v| version)?(?: ?1 3)?
gpl-1.0 | general | (?:gnu )?general public license(?: v| version)? ?1(?: 0)?
gpl-2.0 | general | (?:gnu )?general public license(?: v| version)? ?2(?: 0)?
gpl-3.0 | general | (?:gnu )?general public license(?: v| version)? ?3(?: 0)?
gpl-2.0 | gplv2 | (?:gnu )?gplv2
gpl-3.0 | gplv3 | (?:gnu )?gplv3
hpnd | historical | historical permission notice and disclaimer
imagemagick | imagemagick | imagemagick license
ipa | ipa | ipa font license
ipl-1.0 | ibm | ibm public license(?: v| version)?(?: 1 0)?
isc | isc | isc license
json | json | json license
lgpl-2.0 | library | (?:gnu )?library general public license(?: v| version)?(?: ?2(?: 0)?)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public license(?: v| version)? ?2 1
lgpl-3.0 | lesser | (?:gnu )?lesser general public license(?: v| version)? ?3(?: 0)?
lgpl-2.1 | lgplv2 | (?:gnu )?lgplv2(?: 1)?
lgpl-3.0 | lgplv3 | (?:gnu )?lgplv3
llama2 | llama | llama 2 community license(?: agreement)?
llama3 | llama | (?:meta )?llama 3 community license(?: agreement)?
lpl-1.02 | lucent | lucent public license(?: v| version)?(?: 1 02)?
lppl-1.3c | latex | latex project public license(?: v| version)?(?: 1 3c?)?
miros | miros | miros licen[cs]e
mit-0 | attribution | mit no attribution(?: license)?
mit | expat | expat license
mpl-1.0 | mozilla | mozilla public license(?: v| version)? ?1 0
mpl-1.1 | mozilla | mozilla public license(?: v| version)? ?1 1
mpl-2.0 | mozilla | mozilla public license(?: v| version)?(?: ?2 0)?
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
mulanpsl-2.0 | mulan | mulan permissive software license(?: v| version)?(?: ?2)?
nasa-1.3 | nasa | nasa open source agreement(?: 1 3)?
ncsa | illinois | university of illinois ncsa open source license
npl-1.1 | netscape | netscape public license(?: v| version)?(?: 1 1)?
odbl-1.0 | database | open (?:data commons open )?database license(?: v| version)?(?: 1 0)?
odc-by-1.0 | data | open data commons attribution license(?: v| version)?(?: 1 0)?
ofl-1.1 | font | (?:sil )?open font license(?: v| version)?(?: 1 1)?
ogl-uk-3.0 | government | open government licen[cs]e(?: v| version)?(?: ?3 0)?
oldap-2.8 | openldap | openldap public license(?: v| version)?(?: 2 8)?
openssl | openssl | openssl license
osl-3.0 | open | open software license(?: v| version)?(?: 3 0)?
parity-7.0.0 | parity | parity public license(?: 7 0 0)?
pddl-1.0 | domain | public domain dedication and licen[cs]e
php-3.01 | php | php license(?: v| version)?(?: 3 01)?
polyform-nc-1.0.0 | polyform | polyform noncommercial license(?: 1 0 0)?
postgresql | postgresql | postgresql licen[cs]e
psf-2.0 | python | python software foundation license(?: v| version)?(?: 2)?
python-2.0 | python | python license(?: v| version)? ?2 0
qpl-1.0 | q public | q public license(?: v| version)?(?: 1 0)?
rail-m | responsible | (?:bigscience |creativeml )?(?:open ?)?responsible ai license
rpl-1.5 | reciprocal | reciprocal public license(?: v| version)?(?: 1 5)?
ruby | ruby | ruby license
sleepycat | sleepycat | sleepycat license
sspl-1.0 | server | server side public license(?: v| version)?(?: 1)?
tcl | tcl | tcl tk license
unicode-3.0 | unicode | unicode license(?: v| version)?(?: ?3)?
unlicense | unlicense | (?:the )?unlicense
upl-1.0 | universal | universal permissive license(?: v| version)?(?: 1 0)?
vim | vim | vim license
w3c | w3c | w3c software (?:and document )?(?:notice and )?license
watcom-1.0 | watcom | sybase open watcom public license(?: 1 0)?
wtfpl | want | do what the fuck you want to public license
x11 | x11 | x11 license
zlib | zlib | zlib(?: libpng)? license
zpl-2.1 | zope | zope public license(?: v| version)?(?: 2 1)?
"""

#: Label; a word of the sentence; a sentence that only this license's own text holds.
SENTENCES = r"""
agpl-3.0 | remote network | remote network interaction use with the gnu general public license
apache-2.0 | reproduction | terms and conditions for use reproduction and distribution 1 definitions
apache-2.0 | limitations | see the license for the specific language governing permissions and limitations under the license
artistic-2.0 | package | everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed preamble this license establishes the terms under which a given free software package
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause | endorse | neither the name of(?: \S+){1,12} may be used to endorse or promote products derived from this software
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsl-1.0 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
cc0-1.0 | waived | has waived all copyright and related or neighboring rights
gpl-2.0 | option | either version 2 of the license or at your option any later version
gpl-3.0 | option | either version 3 of the license or at your option any later version
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
lgpl-2.1 | option | either version 2 1 of the license or at your option any later version
mit | charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
ms-pl | accept | this license governs use of the accompanying software if you use the software you accept this license
ofl-1.1 | font | this font software is licensed under the sil open font license
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | you just do what the fuck you want to
zlib | misrepresented | the origin of this software must not be misrepresented
"""

#: Families without a version, and signs that a text has terms of some kind.
HINTS = r"""
agpl | affero | affero general public license
bsd | bsd | bsd(?: style)? license
cc | creative commons | (?:under|with) an? creative commons(?: \S+)? license
gpl | gpl | (?:under|with) (?:the )?(?:gnu )?gpl
lgpl | lesser | lesser general public license
public-domain | public domain | (?:dedicated to|released into|placed in|is in) the public domain
proprietary | proprietary and | proprietary and confidential
proprietary | be reproduced | (?:no part of this \S+|may not) be reproduced(?: \S+){0,12} without(?: the)?(?: prior)?(?: express)? (?:written )?permission
proprietary | rights reserved | all rights reserved
"""


class Rule(NamedTuple):
    label: str
    needs: tuple[str, ...]
    pattern: re.Pattern
    rank: int


def _lines(table: str) -> list[list[str]]:
    return [line.split(" | ") for line in table.strip().splitlines()]


def _needs(word: str, pattern: str) -> tuple[str, ...]:
    """What a match holds for certain: the word, and "licen" unless only an optional part of the pattern has it."""
    return (word, "licen") if "licen" in re.sub(r"\((?:[^()]|\([^()]*\))*\)\?", "", pattern) else (word,)


def _whole(pattern: str) -> re.Pattern:
    return re.compile(f"(?<= )(?:{pattern})(?= )")


@functools.cache
def rules() -> tuple[Rule, ...]:
    """All rules, strongest first: license texts and tags, names, hints."""
    made = [Rule(label, _needs(word, pattern), _whole(pattern), TEXT) for label, word, pattern in _lines(SENTENCES)]
    for label in dict.fromkeys(line[0] for line in _lines(LICENSES)):
        spelled = re.sub(r"[-.]", " ", label)
        first = f" {spelled.split()[0]} "
        made.append(Rule(label, ("spdx", first), _whole(f"spdx license identifier {spelled}(?: only| or later)?"), TEXT))
        made.append(Rule(label, ("licen", first), _whole(
            rf"(?:dual )?licen[cs]ed? (?:under|as|with)(?: the)?(?: terms of)?(?: the)? {spelled}(?: only| or later)?(?: licen[cs]e)?"), NAME))
    made += [Rule(label, _needs(word, pattern), _whole(pattern), NAME) for label, word, pattern in _lines(LICENSES)]
    made += [Rule(label, _needs(word, pattern), _whole(pattern), HINT) for label, word, pattern in _lines(HINTS)]
    return tuple(made)


def trigger() -> str:
    """A pattern that every text with a match of some rule has; it holds the rarest of each rule's words."""
    return "|".join(sorted({next((w for w in rule.needs if w in ("licen", "spdx")), rule.needs[0]) for rule in rules()}))
