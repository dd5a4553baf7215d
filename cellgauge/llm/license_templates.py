"""Labelled templates for common public license texts and license notices."""

# Short phrases most commonly used to refer to a license.
KEY_PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: <<var;name="bullet";words="0-1">> Redistributions of source code must retain the
    <<beginOptional>>above<<endOptional>> copyright notice, this list of conditions and the following disclaimer.
    <<var;name="bullet";words="0-1">> Redistributions in binary form must reproduce the
    <<beginOptional>>above<<endOptional>> copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """
    <<var;name="bullet";words="0-1">> Neither the name of <<var;name="holder";words="1-12">> nor the names of its
    contributors may be used to endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED <<beginOptional>>BY <<var;name="holder";words="1-12">><<endOptional>> "AS IS" AND ANY
    EXPRESS OR IMPLIED WARRANTIES"""
_FSF_VERSION = """
    Public License <<var;name="abbreviation";words="0-1">>
    <<beginOptional>>as published by the Free Software Foundation, <<beginOptional>>either<<endOptional>><<endOptional>>
    version"""
_CC_VERSION = '<<var;name="version and jurisdiction";words="0-4">> License'

# Grant clauses for short licenses and standard notices for long ones.
LICENSE_NOTICES = (
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="work";words="1-14">> to deal in the <<var;name="work";words="1-2">> without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the <<var;name="work";words="1-2">>, and to permit persons to whom the <<var;name="work is";words="2-3">>
        furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial
        portions of the""",
    ),
    (
        "mit",
        "under the terms <<beginOptional>>and conditions<<endOptional>> of the MIT license",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "apache-2",
        """Licensed under the Apache <<beginOptional>>Software<<endOptional>> License,
        <<beginOptional>>Version<<endOptional>> 2.0 <<beginOptional>>(the "License"); you may not use
        <<var;name="work";words="1-4">> except in compliance with the License.<<endOptional>>""",
    ),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-2-clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("bsd-3-clause", "SPDX-License-Identifier: BSD-3-Clause"),
    (
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("gpl-2", f"GNU General {_FSF_VERSION} 2"),
    ("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    ("gpl-3", f"GNU General {_FSF_VERSION} 3"),
    ("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    ("lgpl-2.1", f"GNU Lesser General {_FSF_VERSION} 2.1"),
    ("lgpl-3", f"GNU Lesser General {_FSF_VERSION} 3"),
    ("agpl-3", f"GNU Affero General {_FSF_VERSION} 3"),
    (
        "mpl-2",
        'subject to the terms of the Mozilla Public License, <<var;name="version";words="0-1">> 2.0',
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "CC0 1.0 Universal"),
    (
        "cc-by",
        "Creative Commons Attribution 4.0 <<beginOptional>>International<<endOptional>>",
    ),
    ("cc-by", "CC BY 4.0"),
    ("cc-by-sa", f"Creative Commons Attribution-ShareAlike {_CC_VERSION}"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-nc", f"Creative Commons Attribution-NonCommercial {_CC_VERSION}"),
    ("all-rights-reserved", "All rights <<beginOptional>>are<<endOptional>> reserved."),
)

TEMPLATES = KEY_PHRASES + LICENSE_NOTICES
