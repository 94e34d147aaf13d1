"""Texts of common software and content licences, for finding them in documents.

Each entry is (label, key phrase, text).  The text is one paragraph of the licence, or of the
notice that its authors ask for in every file; the key phrase must stand in any copy of it.
"""

#: Whole licences and notices, paragraph by paragraph.
PARAGRAPHS = [
    (
        "mit",
        "Permission is hereby granted, free of charge",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    ),
    (
        "mit",
        "shall be included in all copies or substantial portions of the Software",
        """The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    (
        "mit",
        "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
        """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
        AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
        OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:""",
    ),
    (
        "bsd",
        "Redistributions of source code must retain the above copyright notice",
        """Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer.""",
    ),
    (
        "bsd",
        "Redistributions in binary form must reproduce the above copyright notice",
        """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution.""",
    ),
    (
        "isc",
        "with or without fee is hereby granted",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "isc",
        "THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE",
        """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
        DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    (
        "apache",
        "you may not use this file except in compliance with the License",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "apache",
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    ),
    (
        "gpl",
        "under the terms of the GNU General Public License",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ),
    (
        "mpl",
        "subject to the terms of the Mozilla Public License",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
]

#: Short mentions; here the key phrase alone is enough, and the text tells how full the mention is.
MENTIONS = [
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    ("agpl", "affero general public license", "under the terms of the gnu affero general public license"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by", "creative commons attribution", "licensed under a creative commons attribution 4 0 license"),
]

#: Mentions whose places are counted and reported apart.
BASE_MENTIONS = [
    ("mit", "mit license", "released under the mit license"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "licensed under the gnu general public license version"),
]
