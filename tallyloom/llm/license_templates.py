"""Text templates for detecting common licences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " {name} as published by the Free Software Foundation, either version {version} of the License,"
    " or (at your option) any later version. This program is distributed in the hope that it will"
    " be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or"
    " FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)

# The GNU licences: SPDX identifier, name and version.
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# The Creative Commons 4.0 licences: abbreviation and name.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# (SPDX identifier, text) pairs; the text is the licence's standard short notice or grant clause.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License. Unless"
        " required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied. See the License for the specific language governing"
        " permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its"
        " contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one.",
    ),
    *(
        (spdx, f"Licensed under the {name}, version {version}.")
        for spdx, name, version in _GNU
    ),
    *(
        (spdx, _GNU_NOTICE.format(name=name, version=version))
        for spdx, name, version in _GNU
    ),
    *(
        (f"CC-{abbr}-4.0", f"Licensed under CC {abbr} 4.0.")
        for abbr, _ in _CREATIVE_COMMONS
    ),
    *(
        (
            f"CC-{abbr}-4.0",
            f"Licensed under a Creative Commons {name} 4.0 International License.",
        )
        for abbr, name in _CREATIVE_COMMONS
    ),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)


def build_license_templates(spark: SparkSession) -> DataFrame:
    """Build a (`license`, `text`) DataFrame of the templates and each licence's SPDX tag line."""
    tags = [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(TEMPLATES)]
    licenses, texts = (F.lit(list(column)) for column in zip(*TEMPLATES, *tags))
    df = spark.range(1, numPartitions=1).select(F.inline(F.arrays_zip(licenses, texts)))
    return df.toDF("license", "text")
