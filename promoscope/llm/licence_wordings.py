"""What licence notices say: names and versions of licences, and their usual wordings."""

# Names by licence; a notice may add a version.  The first version stands for notices that name none.
NAMES = {
    "Apache": ["Apache License", "Apache Software License", "Apache"],
    "MIT": ["MIT License", "MIT", "Expat License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "2-clause BSD license", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "3-clause BSD license", "Modified BSD License", "BSD-style license", "BSD License"],
    "ISC": ["ISC License", "ISC"],
    "GPL": ["GNU General Public License", "GPL", "GNU GPL", "GPLv2", "GPLv3"],
    "LGPL": ["GNU Lesser General Public License", "LGPL", "GNU LGPL", "GNU Library General Public License", "LGPLv2.1", "LGPLv3"],
    "AGPL": ["GNU Affero General Public License", "AGPL", "GNU AGPL", "AGPLv3"],
    "MPL": ["Mozilla Public License", "MPL"],
    "EPL": ["Eclipse Public License", "EPL"],
    "CC-BY": ["Creative Commons Attribution License", "Creative Commons Attribution", "CC BY", "Creative Commons BY"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike License", "Creative Commons Attribution-ShareAlike", "CC BY-SA"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial License", "Creative Commons Attribution-NonCommercial", "CC BY-NC"],
    "CC-BY-ND": ["Creative Commons Attribution-NoDerivatives License", "Creative Commons Attribution-NoDerivs", "CC BY-ND"],
    "CC-BY-NC-SA": ["Creative Commons Attribution-NonCommercial-ShareAlike License", "Creative Commons Attribution-NonCommercial-ShareAlike", "CC BY-NC-SA"],
    "CC-BY-NC-ND": ["Creative Commons Attribution-NonCommercial-NoDerivatives License", "Creative Commons Attribution-NonCommercial-NoDerivs", "CC BY-NC-ND"],
    "CC0": ["Creative Commons CC0", "CC0", "CC0 Universal Public Domain Dedication"],
    "Unlicense": ["Unlicense"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}
_CC = ["4.0", "3.0", "2.5", "2.0", "1.0"]
VERSIONS = {
    "Apache": ["2.0", "1.1", "1.0"], "GPL": ["3.0", "2.0", "1.0"], "LGPL": ["3.0", "2.1", "2.0"], "AGPL": ["3.0", "1.0"],
    "MPL": ["2.0", "1.1", "1.0"], "EPL": ["2.0", "1.0"], "CC0": ["1.0"],
    "CC-BY": _CC, "CC-BY-SA": _CC, "CC-BY-NC": _CC, "CC-BY-ND": _CC, "CC-BY-NC-SA": _CC, "CC-BY-NC-ND": _CC,
}
# Ways to name a licence, with its name or its name and version in place of {}.
SENTENCES = [
    "Licensed under the {}.", "Released under the {}.", "This project is licensed under the terms of the {}.", "Licensed under {}.",
    "This work is licensed under a {}.", "Distributed under the {}. See LICENSE for details.", "License: {}",
    "This program is free software, released under the {}", "Text is available under the {}; additional terms may apply.",
    "The source code is available under the {}.", "{}", "Published under {}, see the file COPYING.", "This software is covered by the {}",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.", "The documentation is made available under the {}.",
    "License: {} or later", "{} licensed",
]
# Paragraphs of full notices.
PARAGRAPHS = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to you under the Apache License, Version 2.0"],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this library."],
    "AGPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "This work has been dedicated to the public domain under CC0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", "This software is released into the public domain under the Unlicense."],
    "LicenseRef-All-Rights-Reserved": ["Copyright 2019 the authors. All rights reserved.", "No part of this work may be reproduced without permission. All rights reserved."],
}
# Paragraphs with the same cue words that are no notice of these licences.
OTHERS = [
    "You need a driving license to rent a car.", "The license plate was found in the river.", "He lost his driving license yesterday.",
    "The restaurant lost its liquor license in June.", "License fees are due at the end of the year.", "Her license was renewed by the state.",
    "This software is licensed under a commercial license agreement.", "Please read the license agreement before use.",
    "He is a licensed electrician in this town.", "The copyright office is closed on public holidays.", "A license to kill is a famous film title.",
    "A fishing license is required for every person.", "Licensed under terms that the owner sets out in a contract.",
    "Published under a proprietary license.", "The publisher holds the copyright to this work.", "Copyright 2021 the authors.",
    "This work is protected by copyright law.", "Copyright notices must be kept in every copy.", "The lake lies in the public domain of the county.",
    "Creative commons are shared gardens in our town.", "The apache helicopter landed near the village.", "Students at MIT built a license plate reader.",
    "The version of the license that applies is stated in the contract.", "A copy of the license hangs on the wall of the shop.",
    "The committee discussed redistribution of income.", "The rights to the software are reserved for the buyer.",
]
OTHER_NAMES = [
    "zlib License", "Boost Software License", "Artistic License", "SIL Open Font License", "Business Source License", "Elastic License", "PostgreSQL License",
    "Microsoft Public License", "Open Data Commons License", "Python Software Foundation License", "WTFPL", "company license", "vendor's commercial license",
    "European Union Public License", "end user license agreement", "Server Side Public License",
]
