"""Signature rules for licence statements.

``LICENSES`` names each licence once: label, SPDX ids, address and title
patterns.  Every entry yields ordered rules of falling priority: a machine
tag, a canonical address, a statement that grants the licence by name, and the
bare title.  ``NOTICES`` adds wording of the licences themselves.
Patterns match lower-cased text in which every run of white space is one
space.  Repetition is always bounded, so a scan takes linear time.
"""

from __future__ import annotations

from typing import NamedTuple

import regex


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: regex.Pattern[str]
    weight: float


#: label | keyword that the title holds | SPDX ids | address | title; a dash stands for none.
LICENSES = r"""
mit | mit | mit | opensource\.org/licenses/mit | mit licen[cs]e
mit | expat | - | - | expat licen[cs]e
mit-0 | mit no attribution | mit-0 | opensource\.org/license/mit-0 | mit no attribution
apache-2 | apache | apache-2\.0 | apache\.org/licenses/license-2\.0 | apache (?:software )?licen[cs]e,? (?:version |v\.? ?)?2(?:\.0)?
apache-1.1 | apache | apache-1\.1 | apache\.org/licenses/license-1\.1 | apache (?:software )?licen[cs]e,? (?:version |v\.? ?)?1\.1
gpl-2 | general public | gpl-2\.0(?:-only|-or-later|\+)? | gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0 | (?:gnu )?general public licen[cs]e,? ?(?:version |v\.? ?)?2(?:\.0)?
gpl-2 | gpl | - | - | \b(?:gnu )?gpl,? ?(?:version |v\.? ?)?2(?:\.0)?
gpl-3 | general public | gpl-3\.0(?:-only|-or-later|\+)? | gnu\.org/licenses/gpl-3\.0 | (?:gnu )?general public licen[cs]e,? ?(?:version |v\.? ?)?3(?:\.0)?
gpl-3 | gpl | - | - | \b(?:gnu )?gpl,? ?(?:version |v\.? ?)?3(?:\.0)?
lgpl-2.1 | general public | lgpl-2\.1(?:-only|-or-later|\+)? | gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1 | (?:gnu )?lesser general public licen[cs]e,? ?(?:version |v\.? ?)?2\.1
lgpl-2.1 | lgpl | - | - | \b(?:gnu )?lgpl,? ?(?:version |v\.? ?)?2\.1
lgpl-3 | general public | lgpl-3\.0(?:-only|-or-later|\+)? | gnu\.org/licenses/lgpl-3\.0 | (?:gnu )?lesser general public licen[cs]e,? ?(?:version |v\.? ?)?3(?:\.0)?
lgpl-3 | lgpl | - | - | \b(?:gnu )?lgpl,? ?(?:version |v\.? ?)?3(?:\.0)?
agpl-3 | general public | agpl-3\.0(?:-only|-or-later|\+)? | gnu\.org/licenses/agpl-3\.0 | (?:gnu )?affero general public licen[cs]e,? ?(?:version |v\.? ?)?3(?:\.0)?
agpl-3 | agpl | - | - | \b(?:gnu )?agpl,? ?(?:version |v\.? ?)?3(?:\.0)?
gfdl-1.3 | free documentation | gfdl-1\.3(?:-only|-or-later)? | gnu\.org/licenses/fdl-1\.3 | gnu free documentation licen[cs]e
bsd-2 | bsd | bsd-2-clause | opensource\.org/licenses/bsd-2-clause | (?:simplified bsd|bsd 2-clause|2-clause bsd) licen[cs]e
bsd-3 | bsd | bsd-3-clause | opensource\.org/licenses/bsd-3-clause | (?:new bsd|modified bsd|bsd 3-clause|3-clause bsd) licen[cs]e
bsd-4 | bsd | bsd-4-clause | - | (?:original bsd|bsd 4-clause|4-clause bsd) licen[cs]e
0bsd | zero-clause | 0bsd | opensource\.org/licenses/0bsd | zero-clause bsd
isc | isc licen | isc | opensource\.org/licenses/isc | isc licen[cs]e
zlib | zlib licen | zlib | opensource\.org/licenses/zlib | zlib licen[cs]e
bsl-1 | boost software | bsl-1\.0 | boost\.org/license_1_0\.txt | boost software licen[cs]e
mpl-1.1 | mozilla public | mpl-1\.1 | mozilla\.org/mpl/1\.1 | mozilla public licen[cs]e,? (?:version |v\.? ?)?1\.1
mpl-2 | mozilla public | mpl-2\.0 | mozilla\.org/(?:en-us/)?mpl/2\.0 | mozilla public licen[cs]e,? (?:version |v\.? ?)?2(?:\.0)?
epl-1 | eclipse public | epl-1\.0 | eclipse\.org/legal/epl-v10 | eclipse public licen[cs]e,? (?:version |- ?|v\.? ?)?1(?:\.0)?
epl-2 | eclipse public | epl-2\.0 | eclipse\.org/legal/epl-2\.0 | eclipse public licen[cs]e,? (?:version |- ?|v\.? ?)?2(?:\.0)?
eupl-1.2 | european union public | eupl-1\.2 | joinup\.ec\.europa\.eu/[a-z/]{0,40}eupl | european union public licen[cs]e
cddl-1 | common development | cddl-1\.[01] | opensource\.org/licenses/cddl | common development and distribution licen[cs]e
cpl-1 | common public | cpl-1\.0 | opensource\.org/licenses/cpl | common public licen[cs]e
artistic-2 | artistic licen | artistic-2\.0 | opensource\.org/licenses/artistic-2\.0 | artistic licen[cs]e,? (?:version )?2(?:\.0)?
unlicense | the unlicen | unlicense | unlicense\.org | \bthe unlicen[cs]e
wtfpl | do what the | wtfpl | wtfpl\.net | do what the f[a-z*]{2,4} you want to public licen[cs]e
python-2 | python software | (?:python-2\.0|psf-2\.0) | docs\.python\.org/[0-9/]{0,5}license | python software foundation licen[cs]e
php-3 | php licen | php-3\.0[01]? | php\.net/license | php licen[cs]e
postgresql | postgresql licen | postgresql | postgresql\.org/about/licen[cs]e | postgresql licen[cs]e
ofl-1.1 | sil open font | ofl-1\.1 | scripts\.sil\.org/ofl | sil open font licen[cs]e
odbl | database licen | odbl-1\.0 | opendatacommons\.org/licenses/odbl | open (?:data commons open )?database licen[cs]e
odc-by | open data commons | odc-by-1\.0 | opendatacommons\.org/licenses/by | open data commons attribution licen[cs]e
pddl | public domain dedication | pddl-1\.0 | opendatacommons\.org/licenses/pddl | public domain dedication and licen[cs]e
ncsa | university of illinois | ncsa | opensource\.org/licenses/ncsa | university of illinois/ncsa open source licen[cs]e
ms-pl | microsoft public | ms-pl | opensource\.org/licenses/ms-pl | microsoft public licen[cs]e
bsl-1.1 | business source | busl-1\.1 | mariadb\.com/bsl11 | business source licen[cs]e
sspl | server side public | sspl-1\.0 | mongodb\.com/licensing/server-side-public-license | server side public licen[cs]e
elastic-2 | elastic licen | elastic-2\.0 | elastic\.co/licensing/elastic-license | elastic licen[cs]e 2(?:\.0)?
ecl-2 | educational community | ecl-2\.0 | opensource\.org/licenses/ecl-2\.0 | educational community licen[cs]e,? (?:version |v\.? ?)?2(?:\.0)?
openrail-m | rail | (?:bigscience-)?openrail-m | - | (?:creativeml )?open ?rail(?:-m|\+\+-m)? licen[cs]e
ogl-3 | open government | ogl-uk-3\.0 | nationalarchives\.gov\.uk/doc/open-government-licence/version/3 | open government licen[cs]e
cc0 | cc0 | cc0-1\.0 | creativecommons\.org/publicdomain/zero/1\.0 | \bcc0\b
cc0 | creative commons zero | - | - | creative commons zero\b
cc-by | cc | cc-by-[1-4]\.[05] | creativecommons\.org/licenses/by/[1-4]\.[05] | \bcc[ -]by(?![ -](?:nc|nd|sa|non|no|share))\b
cc-by | creative commons | - | - | creative commons attribution(?![ -](?:nc|nd|sa|non|no|share))\b
cc-by-sa | cc | cc-by-sa-[1-4]\.[05] | creativecommons\.org/licenses/by-sa/[1-4]\.[05] | \bcc[ -]by[ -]sa\b
cc-by-sa | creative commons | - | - | creative commons attribution[ -]share ?alike\b
cc-by-nd | cc | cc-by-nd-[1-4]\.[05] | creativecommons\.org/licenses/by-nd/[1-4]\.[05] | \bcc[ -]by[ -]nd\b
cc-by-nd | creative commons | - | - | creative commons attribution[ -]no ?deriv[a-z]{0,8}\b
cc-by-nc | cc | cc-by-nc-[1-4]\.[05] | creativecommons\.org/licenses/by-nc/[1-4]\.[05] | \bcc[ -]by[ -]nc(?![ -](?:nd|sa|no|share))\b
cc-by-nc | creative commons | - | - | creative commons attribution[ -]non-?commercial(?![ -](?:nd|sa|no|share))\b
cc-by-nc-sa | cc | cc-by-nc-sa-[1-4]\.[05] | creativecommons\.org/licenses/by-nc-sa/[1-4]\.[05] | \bcc[ -]by[ -]nc[ -]sa\b
cc-by-nc-sa | creative commons | - | - | creative commons attribution[ -]non-?commercial[ -]share ?alike\b
cc-by-nc-nd | cc | cc-by-nc-nd-[1-4]\.[05] | creativecommons\.org/licenses/by-nc-nd/[1-4]\.[05] | \bcc[ -]by[ -]nc[ -]nd\b
cc-by-nc-nd | creative commons | - | - | creative commons attribution[ -]non-?commercial[ -]no ?deriv[a-z]{0,8}\b
"""

#: label | keyword | pattern of wording.  Licences share sentences, so a pattern spans all that tells one from the others.
NOTICES = r"""
mit | free of charge | permission is hereby granted, free of charge, to any person obtaining a copy
mit | merge, publish | to use, copy, modify, merge, publish, distribute, sublicense,? and/or sell copies
isc | with or without fee | permission to use, copy, modify,? and/?(?:or)? distribute this software for any purpose with or without fee
bsd-2 | binary forms | redistribution and use in source and binary forms, with or without modification, are permitted
bsd-3 | endorse or promote | (?:redistribution and use in source and binary forms.{0,900}?)?neither the name of .{1,80}? nor the names of its contributors may be used to endorse or promote
bsd-4 | advertising materials | (?:redistribution and use in source and binary forms.{0,900}?)?all advertising materials mentioning features or use of this software must display(?:.{0,600}?endorse or promote products)?
zlib | express or implied warranty | this software is provided 'as-is', without any express or implied warranty
gpl-2 | either version 2 | gnu general public license as published .{0,60}?either version 2 of the license, or(?:.{0,600}?copy of the gnu general public license)?
gpl-3 | either version 3 | gnu general public license as published .{0,60}?either version 3 of the license, or(?:.{0,600}?copy of the gnu general public license)?
lgpl-2.1 | either version 2.1 | gnu lesser general public license as published .{0,60}?either version 2\.1 of the license, or(?:.{0,600}?copy of the gnu lesser general public license)?
lgpl-3 | either version 3 | gnu lesser general public license as published .{0,60}?either version 3 of the license, or(?:.{0,600}?copy of the gnu lesser general public license)?
agpl-3 | either version 3 | gnu affero general public license as published .{0,60}?either version 3 of the license, or(?:.{0,600}?copy of the gnu affero general public license)?
gpl | general public | gnu general public licen[cs]e(?!,? ?(?:version|v\.? ?)? ?[23])
lgpl | lesser general | gnu lesser general public licen[cs]e(?!,? ?(?:version|v\.? ?)? ?[23])
mpl-2 | mozilla public | subject to the terms of the mozilla public license, v\. 2\.0
bsl-1 | machine-executable | machine-executable object code generated by a source language processor
unlicense | free and unencumbered | this is free and unencumbered software released into the public domain
ofl-1.1 | reserved font | this font software is licensed under the sil open font license
wtfpl | you just do | you just do what the f[a-z*]{2,4} you want to
public-domain | public domain | (?:released|dedicated|placed) (?:in)?to the public domain|in the public domain
all-rights-reserved | all rights reserved | \ball rights reserved\b
proprietary | confidential | proprietary and confidential|confidential and proprietary
"""

#: Other ids that may stand before one in a machine tag.
_ALTERNATIVES = r"(?:\(*[\w.+-]{1,40}\)* (?:or|and|with) \(*){0,9}"
_GRANT = r"(?:licen[cs]ed|released|distributed|available|published|provided|shared|covered)(?: to you)? (?:under|by)(?: the)?(?: terms of(?: the)?)? "


def _fields(table: str) -> list[list[str]]:
    return [line.split(" | ") for line in table.strip().splitlines()]


def rules() -> list[Rule]:
    """All rules, highest priority first."""
    found = []
    for label, keyword, spdx, address, title in _fields(LICENSES):
        if spdx != "-":
            found.append((label, 4, "spdx-license-identifier", rf"(?<=spdx-license-identifier: ?\(*{_ALTERNATIVES})(?:{spdx})(?![\w.-])", 1.0))
            found.append((label, 2, "licen", rf"\blicen[cs]e(?:d under)?[:=]? ?[\"'(]?(?:{spdx})(?![\w.-])", 0.9))
        if address != "-":
            host = address.partition("/")[0].replace("\\", "")
            found.append((label, 4, host, address, 1.0))
        found.append((label, 3, keyword, _GRANT + f"(?:{title})", 1.0))
        found.append((label, 1, keyword, title, 0.6))
    found += [(label, 3, keyword, pattern, 0.9) for label, keyword, pattern in _fields(NOTICES)]
    made = [Rule(label, priority, keyword, regex.compile(pattern), weight) for label, priority, keyword, pattern, weight in found]
    return sorted(made, key=lambda rule: -rule.priority)
