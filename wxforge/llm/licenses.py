"""License notices found by ordered signature rules.

Each license has several names, and each name may stand in several kinds of notice;
every combination is a rule with a priority.  Characteristic sentences of the licenses'
own texts are rules as well, so a license is found without its name.  Between words, any
white space and comment marks may stand.  A rule runs on every text that holds the words
it cannot match without.  A detection inside
another one of equal or higher priority is dropped.

Null and empty texts hold nothing.  Repeated rows get equal results.  Everything
runs on built-in column functions.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxforge.llm.privacy import pattern_spans

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label, words that every text with the name holds (see ``plain``), name as it stands in notices
LICENSES = [
    ("agpl", "affero general public licen", r"(?:gnu )?affero general public licen[cs]e"),
    ("agpl", "agpl", r"agpl(?:-?[0-9.]+)?"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e|apache-[0-9.]+"),
    ("artistic", "artistic licen", r"artistic licen[cs]e"),
    ("boost", "boost software licen", r"boost software licen[cs]e"),
    ("boost", "bsl 1 0", r"bsl-1\.0"),
    ("bsd", "bsd", r"(?:modified |simplified |new )?bsd(?: [0-9]-clause)? licen[cs]e|bsd-[0-9]-clause"),
    ("cc-by", "cc by", r"cc[ -]by(?![ -](?:nc|nd|sa))"),
    ("cc-by", "creative commons attribution", r"creative commons attribution(?! ?-? ?(?:non|no|share))"),
    ("cc-by-nc", "cc by nc", r"cc[ -]by-nc(?:-sa|-nd)?"),
    ("cc-by-nc", "creative commons attribution", r"creative commons attribution ?-? ?noncommercial"),
    ("cc-by-nd", "cc by nd", r"cc[ -]by-nd"),
    ("cc-by-nd", "creative commons attribution", r"creative commons attribution ?-? ?noderivatives"),
    ("cc-by-sa", "cc by sa", r"cc[ -]by-sa"),
    ("cc-by-sa", "creative commons attribution", r"creative commons attribution ?-? ?sharealike"),
    ("cc0", "cc0", r"cc0(?:-1\.0| 1\.0)?(?: universal)?"),
    ("cddl", "common development and distribution licen", r"common development and distribution licen[cs]e"),
    ("cddl", "cddl", r"cddl(?:-?[0-9.]+)?"),
    ("epl", "eclipse public licen", r"eclipse public licen[cs]e"),
    ("epl", "epl ", r"epl-[0-9.]+"),
    ("eupl", "european union public licen", r"european union public licen[cs]e"),
    ("eupl", "eupl", r"eupl(?:-?[0-9.]+)?"),
    ("gpl", "gpl", r"gplv?-?[23](?:\.0)?(?:-only|-or-later|\+)?"),
    ("gpl", "general public licen", r"(?:gnu )?general public licen[cs]e"),
    ("isc", "isc licen", r"isc licen[cs]e"),
    ("lgpl", "lesser general public licen", r"(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl", "lgpl", r"lgplv?-?[23](?:\.[01])?(?:-only|-or-later|\+)?"),
    ("mit", "mit licen", r"(?:the )?mit licen[cs]e"),
    ("mit", "expat licen", r"expat licen[cs]e"),
    ("mpl", "mozilla public licen", r"mozilla public licen[cs]e"),
    ("mpl", "mpl ", r"mpl-[0-9.]+"),
    ("ofl", "open font licen", r"(?:sil )?open font licen[cs]e"),
    ("odbl", "open database licen", r"open database licen[cs]e"),
    ("public-domain", "public domain", r"public domain"),
    ("unlicense", "the unlicense", r"the unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib licen", r"zlib licen[cs]e"),
]
# priority, confidence, what stands around the name
NOTICES = [
    (9, 1.0, r"spdx-license-identifier: ?{name}"),
    (8, 0.95, r"licen[cs]ed under (?:the )?(?:terms of )?(?:the )?{name}(?:,? version [0-9.]+)?"),
    (8, 0.95, r"released (?:under|into) (?:the )?{name}"),
    (8, 0.95, r"distributed under (?:the )?(?:terms of )?(?:the )?{name}"),
    (7, 0.9, r"(?:available|published|provided) under (?:the )?{name}"),
    (7, 0.9, r"subject to (?:the )?(?:terms of )?(?:the )?{name}"),
    (6, 0.85, r"under the terms of (?:the )?{name}"),
    (5, 0.8, r"licen[cs]e: ?{name}"),
    (4, 0.75, r"{name},? version [0-9.]+"),
    (2, 0.6, r"see (?:the )?{name}"),
    (1, 0.5, r"{name}"),
]
# By label: sentences of the license's own text or of its standard notice, without punctuation.
TEXTS = {
    "afl": """
        licensed under the academic free license version
    """,
    "agpl": """
        interacting with it remotely through a computer network
        gnu affero general public license is a free copyleft license for software and other kinds of works
        your modified version must prominently offer all users interacting with it remotely
        opportunity to receive the corresponding source of your version by providing access to the corresponding source from a network server
        specifically designed to ensure cooperation with the community in the case of network server software
    """,
    "apache": """
        each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
        distributed under the license is distributed on an as is basis without warranties or conditions of any kind
        unless required by applicable law or agreed to in writing software distributed under the license
        each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable except as stated in this section patent license
        you must cause any modified files to carry prominent notices stating that you changed the files
        if the work includes a notice text file as part of its distribution
        redistributions of apache software must retain
    """,
    "artistic": """
        the copyright holder maintains some semblance of artistic control
        copyright holder maintains some artistic control over the development of that package
        you may make and give away verbatim copies of the source form of the standard version of this package
        you may charge a reasonable copying fee for any distribution of this package
        rename any non standard executables so the names do not conflict with standard executables
    """,
    "beerware": """
        as long as you retain this notice you can do whatever you want with this stuff
        if we meet some day and you think this stuff is worth it you can buy me a beer in return
    """,
    "boost": """
        solely in the form of machine executable object code generated by a source language processor
        obtaining a copy of the software and accompanying documentation covered by this license
        permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
        the copyright notices in the software and this entire statement including the above license grant
    """,
    "bsd": """
        redistribution and use in source and binary forms with or without modification are permitted
        redistributions of source code must retain the above copyright notice
        redistributions in binary form must reproduce the above copyright notice
        may be used to endorse or promote products derived from this software without specific prior written permission
        neither the name of the copyright holder nor the names of its contributors may be used
        neither the name of the university nor the names of its contributors may be used
        all advertising materials mentioning features or use of this software must display the following acknowledgement
        this software is provided by the copyright holders and contributors as is and any express or implied warranties
        this software is provided by the regents and contributors as is
        use of this source code is governed by a bsd style license
    """,
    "busl": """
        the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
        effective on the change date or the fourth anniversary of the first publicly available distribution
    """,
    "bzip2": """
        this program bzip2 the associated library libbzip2 and all documentation are copyright
    """,
    "cc-by": """
        this work is licensed under a creative commons attribution 4.0 international license
        this work is licensed under the creative commons attribution 3.0 unported license
    """,
    "cc-by-nc": """
        this work is licensed under a creative commons attribution noncommercial 4.0 international license
        primarily intended for or directed towards commercial advantage or private monetary compensation
    """,
    "cc-by-nd": """
        this work is licensed under a creative commons attribution noderivatives 4.0 international license
    """,
    "cc-by-sa": """
        this work is licensed under a creative commons attribution sharealike 4.0 international license
        adapter's license you apply must be a creative commons license with the same license elements this version or later
    """,
    "cc0": """
        affirmer hereby overtly fully permanently irrevocably and unconditionally waives
        the person who associated a work with this deed has dedicated the work to the public domain
        to the extent possible under law the author has waived all copyright and related or neighboring rights
        certain owners wish to permanently relinquish those rights to a work for the purpose of contributing to a commons
    """,
    "cddl": """
        the initial developer hereby grants you a world wide royalty free non exclusive license
        any covered software that you distribute or otherwise make available in executable form must also be made available in source code form
        the contents of this file are subject to the terms of the common development and distribution license
        when distributing covered code include this cddl header in each file
    """,
    "cecill": """
        this software is governed by the cecill license under french law and abiding by the rules of distribution of free software
    """,
    "commons-clause": """
        the grant of rights under the license will not include and the license does not grant to you the right to sell the software
    """,
    "cpal": """
        the contents of this file are subject to the common public attribution license
    """,
    "cpl": """
        the accompanying program is provided under the terms of this common public license
    """,
    "elastic": """
        you may not provide the software to third parties as a hosted or managed service
        you may not move change disable or circumvent the license key functionality in the software
    """,
    "epl": """
        any use reproduction or distribution of the program constitutes recipient's acceptance of this agreement
        the accompanying program is provided under the terms of this eclipse public license
        this program and the accompanying materials are made available under the terms of the eclipse public license
        if recipient institutes patent litigation against any entity including a cross claim or counterclaim in a lawsuit alleging that the program itself
    """,
    "eupl": """
        licensed under the eupl
        the work is a work in progress which is continuously improved by numerous contributors
        the licensor hereby grants you a worldwide royalty free non exclusive sublicensable licence to do the following
        any litigation resulting from the interpretation of this license arising between the european union institutions
    """,
    "freetype": """
        portions of this software are copyright the freetype project
        this license grants a worldwide royalty free perpetual and irrevocable right and license to use execute perform compile display copy create derivative works of distribute and sublicense the freetype project
    """,
    "gfdl": """
        permission is granted to copy distribute and/or modify this document under the terms of the gnu free documentation license
        with no invariant sections no front cover texts and no back cover texts
    """,
    "gpl": """
        this program is free software you can redistribute it and/or modify it under the terms of the gnu general public license
        intended to guarantee your freedom to share and change
        you should have received a copy of the gnu general public license along with this program
        the gnu general public license is a free copyleft license for software and other kinds of works
        the gnu general public license does not permit incorporating your program into proprietary programs
        activities other than copying distribution and modification are not covered by this license they are outside its scope
        you must cause any work that you distribute or publish that in whole or in part contains or is derived from the program
    """,
    "hpnd": """
        permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
    """,
    "icu": """
        permission to use copy modify and distribute the unicode data files
    """,
    "ijg": """
        this software is based in part on the work of the independent jpeg group
    """,
    "imagemagick": """
        licensed under the imagemagick license
    """,
    "ipl": """
        the accompanying program is provided under the terms of this ibm public license
    """,
    "isc": """
        permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby granted
        permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
        the software is provided as is and the author disclaims all warranties with regard to this software
        the software is provided as is and isc disclaims all warranties with regard to this software
    """,
    "json": """
        the software shall be used for good not evil
    """,
    "lgpl": """
        this library is free software you can redistribute it and/or modify it under the terms of the gnu lesser general public license
        a program that contains no derivative of any portion of the library but is designed to work with the library
        you should have received a copy of the gnu lesser general public license along with this library
        you should have received a copy of the gnu library general public license
        this version of the gnu lesser general public license incorporates the terms and conditions of version 3
        you may convey a combined work under terms of your choice
        when a program is linked with a library whether statically or using a shared library
    """,
    "libpng": """
        the png reference library is supplied as is
        the contributing authors and group 42 inc disclaim all warranties expressed or implied
    """,
    "lppl": """
        this work may be distributed and/or modified under the conditions of the latex project public license
        this work has the lppl maintenance status maintained
    """,
    "mit": """
        permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
        the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
        to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense
        in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use
        except as contained in this notice the name of the x consortium shall not be used in advertising
        use of this source code is governed by an mit style license
    """,
    "mpl": """
        this source code form is subject to the terms of the mozilla public license
        if a copy of the mpl was not distributed with this file you can obtain one at
        this source code form is incompatible with secondary licenses as defined by the mozilla public license
        the contents of this file are subject to the mozilla public license version
        alternatively the contents of this file may be used under the terms of either the gnu general public license
    """,
    "ms-pl": """
        if you bring a patent claim against any contributor over patents that you claim are infringed by the software your patent license from such contributor to the software ends automatically
        this license governs use of the accompanying software if you use the software you accept this license
    """,
    "ms-rl": """
        for any file you distribute that contains code from the software in source code or binary format you must provide recipients the source code to that file along with a copy of this license
    """,
    "mulanpsl": """
        is licensed under mulan psl v2
    """,
    "ncsa": """
        to deal with the software without restriction including without limitation the rights to use copy modify merge
        redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimers
    """,
    "npl": """
        the contents of this file are subject to the netscape public license
    """,
    "odbl": """
        any derivative database that you publicly use must be only under the terms of
        this database is made available under the open database license
        any rights in individual contents of the database are licensed under the database contents license
        intended to allow users to freely share modify and use this database while maintaining this same freedom for others
    """,
    "ofl": """
        permission is hereby granted free of charge to any person obtaining a copy of the font software
        no modified version of the font software may use the reserved font name
        this font software is licensed under the sil open font license
        neither the font software nor any of its individual components in original or modified versions may be sold by itself
        the fonts and derivatives however cannot be released under any other type of license
        the requirement for fonts to remain under this license does not apply to any document created using the fonts
    """,
    "openssl": """
        this product includes software developed by the openssl project for use in the openssl toolkit
        this product includes cryptographic software written by eric young
    """,
    "osl": """
        licensed under the open software license version
    """,
    "pddl": """
        this database is made available under the public domain dedication and license
    """,
    "php": """
        this product includes php software freely available from
        this source file is subject to version 3.01 of the php license
    """,
    "postgresql": """
        permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
    """,
    "public-domain": """
        this work has been released into the public domain by its author
        this file has been put into the public domain
        this code is hereby placed in the public domain
        the author disclaims copyright to this source code in place of a legal notice here is a blessing
    """,
    "python": """
        psf is making python available to licensee on an as is basis
        psf hereby grants licensee a nonexclusive royalty free world wide license to reproduce analyze test perform
    """,
    "qpl": """
        you may copy this license document but not change it this license applies to any software containing a notice placed by the copyright holder saying that it may be distributed under the terms of the q public license
    """,
    "ruby": """
        you may make and give away verbatim copies of the source form of the software without restriction provided that you duplicate all of the original copyright notices
        you can redistribute it and/or modify it under either the terms of the 2 clause bsdl
    """,
    "sleepycat": """
        redistributions in any form must be accompanied by information on how to obtain complete source code for the db software
    """,
    "spl": """
        the contents of this file are subject to the sun public license
    """,
    "sspl": """
        if you make the functionality of the program or a modified version available to third parties as a service you must make the service source code available
    """,
    "tcl": """
        the authors hereby grant permission to use copy modify distribute and license this software and its documentation for any purpose
    """,
    "unicode": """
        unicode data files include all data files under the directories
    """,
    "unlicense": """
        this is free and unencumbered software released into the public domain
        anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary
        the author or authors of this software dedicate any and all copyright interest in the software to the public domain
        we intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law
    """,
    "upl": """
        to any person obtaining a copy of this software associated documentation and/or data collectively the software free of charge and under any and all copyright rights
    """,
    "vim": """
        there are no restrictions on distributing unmodified copies of vim
    """,
    "w3c": """
        permission to copy modify and distribute this work with or without modification for any purpose and without fee or royalty is hereby granted
        this work is being provided by the copyright holders under the following license
    """,
    "wtfpl": """
        you just do what the fuck you want to
        everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
        do what the fuck you want to public license
    """,
    "x11": """
        except as contained in this notice the name of the above copyright holders shall not be used in advertising or otherwise to promote the sale use or other dealings
    """,
    "zlib": """
        this software is provided as is without any express or implied warranty in no event will the authors be held liable
        the origin of this software must not be misrepresented you must not claim that you wrote the original software
        permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely
        altered source versions must be plainly marked as such and must not be misrepresented as being the original software
        if you use this software in a product an acknowledgment in the product documentation would be appreciated but is not required
    """,
    "zpl": """
        this software is subject to the provisions of the zope public license
    """,
}
# What may stand between two words: white space and comment marks; in sentences also punctuation.
GAP, LOOSE_GAP = r"[\s*#/;%!|>-]", r"[^\p{L}\p{N}]"


def _spaced(pattern: str) -> str:
    """The pattern with every space, also an optional one, standing for any gap between words."""
    return pattern.replace("[ -]", f"(?:-|{GAP}+)").replace(" ?", f"{GAP}*").replace(" ", f"{GAP}+")


RULES = [(label, keyword, priority, confidence, rf"(?i)(?<![a-z0-9]){_spaced(notice.format(name=f'(?:{name})'))}(?![a-z0-9])")
         for priority, confidence, notice in NOTICES for label, keyword, name in LICENSES]
SENTENCES = [(label, re.sub(r"[\W_]+", " ", sentence.strip()), sentence.strip()) for label, text in TEXTS.items() for sentence in text.strip().splitlines()]
RULES += [(label, keyword, 8, 0.95, rf"(?i)(?<![a-z0-9]){keyword.replace(' ', LOOSE_GAP + '++')}(?![a-z0-9])") for label, keyword, _ in SENTENCES]
# Each rule's keyword holds one of these, so that most texts need no closer look; keywords without a common stem stand for themselves.
STEMS = ["licen", "gpl", "permission", "software", "copyright", "redistribut", "public domain", "apache", "bsd", "mpl ", "epl ", "cddl", "eupl",
         "bsl 1 0", "cc by", "cc0", "creative commons", "wtfpl"]
STEMS += sorted({keyword for _, keyword, *_ in RULES if not any(stem in keyword for stem in STEMS)})

DETECTION_TYPE = "array<struct<start:int,end:int,label:string,priority:int,confidence:double>>"


def plain(text: Column) -> Column:
    """Words in lower case with single spaces; every gap that a rule allows becomes one."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")


def _rules_by_keyword() -> Column:
    keyed: dict[str, list[Column]] = {}
    for label, keyword, priority, confidence, pattern in RULES:
        keyed.setdefault(keyword, []).append(F.struct(F.lit(label).alias("label"), F.lit(priority).alias("priority"),
                                                      F.lit(confidence).alias("confidence"), F.lit(pattern).alias("pattern")))
    return F.array(*[F.struct(F.lit(keyword).alias("keyword"), F.array(*rules).alias("rules")) for keyword, rules in keyed.items()])


def detections(text: Column) -> Column:
    """Array of (start, end, label, priority, confidence) that no other detection covers."""
    def found(rules: Column) -> Column:
        return F.flatten(F.transform(rules, lambda rule: F.transform(
            pattern_spans(text, "license", rule.pattern), lambda span: F.struct(
                span.start.alias("start"), span.end.alias("end"), rule.label.alias("label"), rule.priority.alias("priority"),
                rule.confidence.alias("confidence")))))

    def covers(other: Column, one: Column) -> Column:
        longer = other.end - other.start > one.end - one.start
        return ((other.start <= one.start) & (other.end >= one.end) & (other.priority >= one.priority)
                & (longer | (other.priority > one.priority)))

    def best(words: Column) -> Column:
        rules = F.flatten(F.filter(_rules_by_keyword(), lambda group: F.contains(words, group.keyword))["rules"])
        uncovered = F.transform(F.array(found(rules)), lambda every: F.filter(every, lambda one: ~F.exists(every, lambda other: covers(other, one))))[0]
        return F.when(reduce(or_, [F.contains(words, F.lit(stem)) for stem in STEMS]), uncovered).otherwise(F.array().cast(DETECTION_TYPE))

    return F.transform(F.array(plain(text)), best)[0]


def phrase_places(text: Column) -> Column:
    """Array of (start, label) for every place where the words of a phrase stand in a row; words count from zero."""
    def places(words: Column) -> Column:
        def label(word: Column, at: Column) -> Column:
            cases = [F.when(F.forall(F.array(*[F.get(words, at + k).eqNullSafe(F.lit(part)) for k, part in enumerate(phrase.split())]),
                                     lambda same: same), F.lit(name)) for phrase, name in PHRASES.items()]
            return F.struct(at.alias("start"), F.coalesce(*cases).alias("label"))
        return F.filter(F.transform(words, label), lambda place: place.label.isNotNull())

    nothing = F.array().cast("array<struct<start:int,label:string>>")
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)
    return F.when(text.rlike("(?i)license"), F.transform(F.array(words), places)[0]).otherwise(nothing)
