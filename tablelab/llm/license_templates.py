"""Wording of common licences and licence notices, as templates for ``license_scan``.

``[[...]]`` may be left out, and ``{{a-b}}`` stands for any a to b words. Everything else has to be there
word for word; case and punctuation don't matter.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """``sure`` says how sure a text that the template accepts is under the licence, from 0 to 1."""

    label: str
    sure: float
    wording: str


# Names of licences, which say little by themselves.
NAMES = [
    Template("mit", 0.5, "MIT License"),
    Template("apache", 0.5, "Apache License"),
    Template("gpl", 0.5, "General Public License"),
]

NOTICES = [
    Template("mit-notice", 0.9, "under the [[terms of the]] MIT License"),
    Template("apache-notice", 0.9, "under the [[terms of the]] Apache License [[Version 2.0]]"),
    Template("gpl-notice", 0.9, """under the [[terms of the]] GNU [[Affero]] [[Lesser]] General Public License
        [[version {{1-2}}]] [[or later]]"""),
    Template("cc-notice", 0.9, "under [[a]] [[the]] Creative Commons Attribution [[NonCommercial]] [[ShareAlike]] [[NoDerivatives]]"),
    Template("cc-notice", 0.9, "under [[a]] [[the]] CC BY [[NC]] [[SA]] [[ND]] {{1-2}}"),
]

TEXTS = [
    Template("mit-text", 1.0, """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice [[(including the next paragraph)]] shall be
        included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
        OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {{1-20}} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"""),
    Template("isc-text", 1.0, """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies. THE SOFTWARE IS PROVIDED "AS IS" AND {{1-20}} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {{1-20}} BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
        AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE"""),
    Template("bsd-text", 1.0, """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: [[1.]] Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution. [[[[3.]] Neither the name of {{1-20}} may be used to endorse or
        promote products derived from this software without specific prior written permission.]] THIS SOFTWARE IS PROVIDED BY
        {{1-20}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED"""),
    Template("apache-text", 1.0, """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at {{1-10}} Unless required by applicable
        law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"""),
    Template("gpl-text", 1.0, """is free software[[:]] you can redistribute it and/or modify it under the terms of the GNU
        [[Affero]] [[Lesser]] General Public License as published by the Free Software Foundation, either version {{1-2}} of the
        License, or (at your option) any later version"""),
]

TEMPLATES = [*NAMES, *NOTICES, *TEXTS]
