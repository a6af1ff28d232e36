"""Signatures of licences and copyright notices.

Patterns match whole words of a text in which A-Z are lower-cased and everything but
letters and digits is a single space, so version 2.0 reads ``2 0``. Rules stand under a
keyword that every match contains; texts without it skip them. Each rule has a priority:

4  wording of the licence itself, or a full notice
3  an identifier or an address
2  a name with its version
1  a name alone, or a sign that some licence applies
"""

from __future__ import annotations

import re

RULES = """
apache
4 apache-2.0: licensed under the apache license version 2 0
4 apache-2.0: you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0
3 apache-2.0: apache org licenses license 2 0( html| txt)?
3 apache-1.1: apache org licenses license 1 1
2 apache-2.0: apache( software)? licen[cs]e( version| v)? ?2( 0)?
2 apache-2.0: apache 2( 0)?( licen[cs]ed?)?
2 apache-1.1: apache( software)? licen[cs]e( version| v)? ?1 1
2 apache-1.0: apache( software)? licen[cs]e( version| v)? ?1( 0)?
1 apache: apache( software| public)? licen[cs]ed?
spdx
3 apache-2.0: spdx license identifier apache 2 0
3 apache-1.1: spdx license identifier apache 1 1
3 mit: spdx license identifier mit
3 mit-0: spdx license identifier mit 0
3 bsd-2-clause: spdx license identifier bsd 2 clause
3 bsd-3-clause: spdx license identifier bsd 3 clause
3 0bsd: spdx license identifier 0bsd
3 isc: spdx license identifier isc
3 zlib: spdx license identifier zlib
3 unlicense: spdx license identifier unlicense
3 cc0-1.0: spdx license identifier cc0 1 0
3 cc-by-4.0: spdx license identifier cc by 4 0
3 cc-by-sa-4.0: spdx license identifier cc by sa 4 0
3 gpl-2.0-only: spdx license identifier gpl 2 0( only)?
3 gpl-2.0-or-later: spdx license identifier gpl 2 0 or later
3 gpl-3.0-only: spdx license identifier gpl 3 0( only)?
3 gpl-3.0-or-later: spdx license identifier gpl 3 0 or later
3 lgpl-2.1-only: spdx license identifier lgpl 2 1( only)?
3 lgpl-2.1-or-later: spdx license identifier lgpl 2 1 or later
3 lgpl-3.0-only: spdx license identifier lgpl 3 0( only)?
3 lgpl-3.0-or-later: spdx license identifier lgpl 3 0 or later
3 agpl-3.0-only: spdx license identifier agpl 3 0( only)?
3 agpl-3.0-or-later: spdx license identifier agpl 3 0 or later
3 mpl-2.0: spdx license identifier mpl 2 0
3 epl-2.0: spdx license identifier epl 2 0
3 bsl-1.0: spdx license identifier bsl 1 0
1 spdx: spdx license identifier
general public
4 gpl: this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
4 gpl-2.0-or-later: gnu general public license as published by the free software foundation either version 2 of the license or( at your option)? any later version
4 gpl-3.0-or-later: gnu general public license as published by the free software foundation either version 3 of the license or( at your option)? any later version
4 gpl-2.0-only: under the terms of the gnu general public license version 2 only
4 lgpl-2.1-or-later: gnu lesser general public license as published by the free software foundation either version 2 1 of the license or( at your option)? any later version
4 lgpl-3.0-or-later: gnu lesser general public license as published by the free software foundation either version 3 of the license or( at your option)? any later version
4 agpl-3.0-or-later: gnu affero general public license as published by the free software foundation either version 3 of the license or( at your option)? any later version
2 gpl-1.0: (gnu )?general public licen[cs]e( version| v)? ?1( 0)?
2 gpl-2.0: (gnu )?general public licen[cs]e( version| v)? ?2( 0)?
2 gpl-3.0: (gnu )?general public licen[cs]e( version| v)? ?3( 0)?
2 lgpl-2.0: (gnu )?(lesser|library) general public licen[cs]e( version| v)? ?2( 0)?
2 lgpl-2.1: (gnu )?(lesser|library) general public licen[cs]e( version| v)? ?2 1
2 lgpl-3.0: (gnu )?lesser general public licen[cs]e( version| v)? ?3( 0)?
2 agpl-3.0: (gnu )?affero general public licen[cs]e( version| v)? ?3( 0)?
1 agpl: (gnu )?affero general public licen[cs]e
1 lgpl: (gnu )?(lesser|library) general public licen[cs]e
1 gpl: general public license
1 gpl: general public licence
gpl
2 gpl-2.0: (gnu )?gpl ?v?2( 0)?( only)?
2 gpl-2.0-or-later: (gnu )?gpl ?v?2( 0)? or( any)? later
2 gpl-3.0: (gnu )?gpl ?v?3( 0)?( only)?
2 gpl-3.0-or-later: (gnu )?gpl ?v?3( 0)? or( any)? later
2 lgpl-2.1: (gnu )?lgpl ?v?2 1
2 lgpl-3.0: (gnu )?lgpl ?v?3( 0)?
2 agpl-3.0: (gnu )?agpl ?v?3( 0)?
1 gpl: (gnu gpl|gpl licen[cs]ed?|under the gpl)
1 lgpl: (gnu lgpl|lgpl licen[cs]ed?|under the lgpl)
1 agpl: (gnu agpl|agpl licen[cs]ed?|under the agpl)
gnu org
3 gpl-2.0: gnu org licenses( old licenses)? gpl 2 0
3 gpl-3.0: gnu org licenses gpl 3 0
3 lgpl-2.1: gnu org licenses( old licenses)? lgpl 2 1
3 lgpl-3.0: gnu org licenses lgpl 3 0
3 agpl-3.0: gnu org licenses agpl 3 0
3 gfdl-1.3: gnu org licenses fdl 1 3
3 gpl: gnu org licenses gpl( html)?
3 lgpl: gnu org licenses lgpl( html)?
1 gnu: gnu org (copyleft|licenses)
free documentation
4 gfdl: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
2 gfdl-1.1: (gnu )?free documentation licen[cs]e version 1 1
2 gfdl-1.2: (gnu )?free documentation licen[cs]e version 1 2
2 gfdl-1.3: (gnu )?free documentation licen[cs]e version 1 3
1 gfdl: (gnu )?free documentation licen[cs]e
creativecommons
3 cc-by-1.0: creativecommons org licenses by 1 0
3 cc-by-2.0: creativecommons org licenses by 2 0
3 cc-by-2.5: creativecommons org licenses by 2 5
3 cc-by-3.0: creativecommons org licenses by 3 0
3 cc-by-4.0: creativecommons org licenses by 4 0
3 cc-by-sa-2.0: creativecommons org licenses by sa 2 0
3 cc-by-sa-2.5: creativecommons org licenses by sa 2 5
3 cc-by-sa-3.0: creativecommons org licenses by sa 3 0
3 cc-by-sa-4.0: creativecommons org licenses by sa 4 0
3 cc-by-nc-2.0: creativecommons org licenses by nc 2 0
3 cc-by-nc-3.0: creativecommons org licenses by nc 3 0
3 cc-by-nc-4.0: creativecommons org licenses by nc 4 0
3 cc-by-nd-3.0: creativecommons org licenses by nd 3 0
3 cc-by-nd-4.0: creativecommons org licenses by nd 4 0
3 cc-by-nc-sa-3.0: creativecommons org licenses by nc sa 3 0
3 cc-by-nc-sa-4.0: creativecommons org licenses by nc sa 4 0
3 cc-by-nc-nd-3.0: creativecommons org licenses by nc nd 3 0
3 cc-by-nc-nd-4.0: creativecommons org licenses by nc nd 4 0
3 cc0-1.0: creativecommons org publicdomain zero 1 0
3 public-domain: creativecommons org publicdomain mark 1 0
1 cc: creativecommons org licenses
creative commons
2 cc-by-3.0: creative commons attribution( licen[cs]e)? 3 0
2 cc-by-4.0: creative commons attribution( licen[cs]e)? 4 0
2 cc-by-sa-3.0: creative commons attribution share ?alike( licen[cs]e)? 3 0
2 cc-by-sa-4.0: creative commons attribution share ?alike( licen[cs]e)? 4 0
2 cc-by-nc-4.0: creative commons attribution non ?commercial( licen[cs]e)? 4 0
2 cc-by-nd-4.0: creative commons attribution no ?deriv(ative|ative work)?s( licen[cs]e)? 4 0
2 cc-by-nc-sa-4.0: creative commons attribution non ?commercial share ?alike( licen[cs]e)? 4 0
2 cc-by-nc-nd-4.0: creative commons attribution non ?commercial no ?deriv(ative|ative work)?s( licen[cs]e)? 4 0
2 cc0-1.0: creative commons( cc0| zero)( 1 0)?( universal)?
1 cc-by-nc-nd: creative commons attribution non ?commercial no ?deriv(ative|ative work)?s
1 cc-by-nc-sa: creative commons attribution non ?commercial share ?alike
1 cc-by-nc: creative commons attribution non ?commercial
1 cc-by-sa: creative commons attribution share ?alike
1 cc-by-nd: creative commons attribution no ?deriv(ative|ative work)?s
1 cc-by: creative commons attribution
1 cc: creative commons( licen[cs]ed?)?
cc by
2 cc-by-2.0: cc by 2 0
2 cc-by-2.5: cc by 2 5
2 cc-by-3.0: cc by 3 0
2 cc-by-4.0: cc by 4 0
2 cc-by-sa-2.0: cc by sa 2 0
2 cc-by-sa-2.5: cc by sa 2 5
2 cc-by-sa-3.0: cc by sa 3 0
2 cc-by-sa-4.0: cc by sa 4 0
2 cc-by-nc-2.0: cc by nc 2 0
2 cc-by-nc-2.5: cc by nc 2 5
2 cc-by-nc-3.0: cc by nc 3 0
2 cc-by-nc-4.0: cc by nc 4 0
2 cc-by-nd-3.0: cc by nd 3 0
2 cc-by-nd-4.0: cc by nd 4 0
2 cc-by-nc-sa-3.0: cc by nc sa 3 0
2 cc-by-nc-sa-4.0: cc by nc sa 4 0
2 cc-by-nc-nd-3.0: cc by nc nd 3 0
2 cc-by-nc-nd-4.0: cc by nc nd 4 0
1 cc-by-nc-nd: cc by nc nd
1 cc-by-nc-sa: cc by nc sa
1 cc-by-nc: cc by nc
1 cc-by-sa: cc by sa
1 cc-by-nd: cc by nd
1 cc-by: cc by
cc0
2 cc0-1.0: cc0 (v ?)?1 0( universal)?
1 cc0: (licensed|released|published|dedicated) (under|to) cc0
mit
3 mit: opensource org licen[cs]es?( php)? mit( license)?( html| php)?
2 mit: (released|licensed|distributed|available|published) under( the)?( terms of)?( the)? mit( x11| expat)? licen[cs]e
2 mit-0: mit no attribution
1 mit: mit( x11| expat)? licen[cs]ed?
1 mit: licen[cs]e mit
permission is hereby granted
4 mit: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
4 bsl-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
4 ncsa: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction
4 bitstream-vera: permission is hereby granted free of charge to any person obtaining a copy of the fonts accompanying this license
2 permissive: permission is hereby granted
permission to use
4 isc: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
4 0bsd: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
4 hpnd: permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
2 permissive: permission to use copy modify( and)?( or)? distribute
redistribution and use
4 bsd: redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
2 bsd: redistribution and use in source and binary forms
neither the name
4 bsd-3-clause: neither the name of .{1,200}? may be used to endorse or promote products derived from this software without specific prior written permission
all advertising materials
4 bsd-4-clause: all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd
3 bsd-2-clause: opensource org licenses bsd 2 clause
3 bsd-3-clause: opensource org licenses bsd 3 clause
2 bsd-2-clause: (bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)( licen[cs]e)?
2 bsd-3-clause: (bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)( licen[cs]e)?
2 bsd-4-clause: (bsd 4 clause|4 clause bsd|four clause bsd|original bsd)( licen[cs]e)?
1 bsd: bsd( style| like)? licen[cs]ed?
mozilla
4 mpl-2.0: this source code form is subject to the terms of the mozilla public license v 2 0
3 mpl-2.0: mozilla org mpl 2 0
3 mpl-1.1: mozilla org mpl( mpl)? 1 1
2 mpl-2.0: mozilla public licen[cs]e( version| v)? ?2( 0)?
2 mpl-1.1: mozilla public licen[cs]e( version| v)? ?1 1
2 mpl-1.0: mozilla public licen[cs]e( version| v)? ?1 0
1 mpl: mozilla public licen[cs]e
eclipse
3 epl-2.0: eclipse org legal epl( v)? ?2( 0)?
3 epl-1.0: eclipse org legal epl v10( html)?
2 epl-2.0: eclipse public licen[cs]e( version| v)? ?2( 0)?
2 epl-1.0: eclipse public licen[cs]e( version| v)? ?1( 0)?
2 edl-1.0: eclipse distribution licen[cs]e( version| v)? ?1( 0)?
1 epl: eclipse public licen[cs]e
european union
2 eupl-1.1: european union public licen[cs]e( version| v)? ?1 1
2 eupl-1.2: european union public licen[cs]e( version| v)? ?1 2
1 eupl: european union public licen[cs]e
common development
2 cddl-1.0: common development and distribution licen[cs]e( cddl)?( version| v)? ?1 0
2 cddl-1.1: common development and distribution licen[cs]e( cddl)?( version| v)? ?1 1
1 cddl: common development and distribution licen[cs]e
public licen
2 cpl-1.0: common public licen[cs]e( version| v)? ?1 0
2 ibm-pl-1.0: ibm public licen[cs]e( version| v)? ?1 0
2 lppl-1.3: latex project public licen[cs]e( version| v)? ?1 3c?
2 qpl-1.0: q public licen[cs]e( version| v)? ?1 0
2 wtfpl: do what the fuck you want to public licen[cs]e
1 cpl: common public licen[cs]e
1 lppl: latex project public licen[cs]e
1 npl: netscape public licen[cs]e
1 sspl-1.0: server side public licen[cs]e
1 spl: sun public licen[cs]e
software licen
2 bsl-1.0: boost software licen[cs]e( version| v)? ?1( 0)?
2 osl-3.0: open software licen[cs]e( version| v)? ?3 0
2 w3c: w3c software licen[cs]e
1 bsl-1.0: boost software licen[cs]e
1 osl: open software licen[cs]e
1 eula: end user software licen[cs]e agreement
1 psf: python software licen[cs]e
python software foundation
2 psf-2.0: python software foundation licen[cs]e( version| v)? ?2
1 psf: python software foundation licen[cs]e
free art
2 lal-1.3: free art licen[cs]e( version)? 1 3
1 lal: free art licen[cs]e
academic free
2 afl-2.1: academic free licen[cs]e( version| v)? ?2 1
2 afl-3.0: academic free licen[cs]e( version| v)? ?3 0
1 afl: academic free licen[cs]e
artistic
2 artistic-1.0: artistic licen[cs]e( version| v)? ?1( 0)?
2 artistic-2.0: artistic licen[cs]e( version| v)? ?2( 0)?
1 artistic: (perl )?artistic licen[cs]e
isc licen
1 isc: isc licen[cs]ed?
zlib
1 zlib: zlib( libpng)? licen[cs]ed?
this software is provided
4 zlib: this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
4 bsd-disclaimer: this software is provided by the (copyright holders|regents|authors?) and contributors as is
1 disclaimer: this software is provided as is
unlicense
3 unlicense: unlicense org
1 unlicense: (the unlicense|unlicense licen[cs]e|under unlicense)
public domain
4 unlicense: this is free and unencumbered software released into the public domain
2 public-domain: (released|placed|dedicated|donated) (in|into|to) the public domain
1 public-domain: (is|are) in the public domain
open font
2 ofl-1.0: (sil )?open font licen[cs]e( version| v)? ?1 0
2 ofl-1.1: (sil )?open font licen[cs]e( version| v)? ?1 1
1 ofl: (sil )?open font licen[cs]e
open data
2 odc-by-1.0: open data commons attribution licen[cs]e( v ?1 0)?
2 odbl-1.0: open data commons open database licen[cs]e( v ?1 0)?
2 pddl-1.0: open data commons public domain dedication and licen[cs]e
1 odc: open data commons
open database
1 odbl: open database licen[cs]e
open government
2 ogl-3.0: open government licen[cs]e( version| v)? ?3( 0)?
2 ogl-2.0: open government licen[cs]e( version| v)? ?2( 0)?
1 ogl: open government licen[cs]e
business source
2 busl-1.1: business source licen[cs]e( version| v)? ?1 1
1 busl: business source licen[cs]e
community license
1 llama-community: llama( 2| 3| 3 1)? community license( agreement)?
1 confluent-community: confluent community license
elastic licen
2 elastic-2.0: elastic licen[cs]e( version| v)? ?2( 0)?
1 elastic: elastic licen[cs]e
responsible ai
1 openrail: responsible ai licen[cs]es?
openrail
1 openrail-m: (creativeml |bigscience )?openrail m
1 openrail: openrail
all rights reserved
4 reserved: copyright( c)?( ©)? (19|20)[0-9][0-9].{1,100}? all rights reserved
1 reserved: all rights reserved
no part of this
4 reserved: no part of this (publication|book|document|work) may be reproduced
without permission
1 reserved: (reproduction|copying|use|reproduced|copied|used) without permission( is)?( prohibited| forbidden)?
without the prior written
1 reserved: without the prior written (permission|consent)
proprietary and confidential
4 proprietary: proprietary and confidential
unauthorized copying
4 proprietary: unauthorized copying of this (file|document|work) via any medium is strictly prohibited
copyright
2 copyright: (copyright( c)?( ©)?|© copyright) (19|20)[0-9][0-9]
1 copyright: copyrighted( material| work)s?
©
2 copyright: © ?(19|20)[0-9][0-9]
"""


def rules(text: str = RULES) -> list[dict]:
    """The rules in the order written: keyword, rank from 0, priority, label, pattern."""
    found: list[dict] = []
    for line in filter(None, text.split("\n")):
        if line[0].isdigit():
            priority, label, pattern = re.fullmatch(r"(\d) ([^:]+): (.+)", line).groups()
            found.append({"keyword": keyword, "rank": len(found), "priority": int(priority), "label": label, "pattern": pattern})
        else:
            keyword = line
    return found
