"""License names and standard notices matched by the scanner, as (label, template) pairs.

Double braces mark key phrases, which must match word for word. Other words may be missing or
slightly out of position. Matching ignores case and punctuation.
"""

# License family names that are always reported, even when nested in a longer notice.
BASE_TEMPLATES = (
    ("cc-by", "{{CC BY}}"),
    ("gpl", "{{General Public License}}"),
    ("reserved", "{{All rights reserved}}"),
)

# Names, SPDX tags and the published wording of common licenses.
NOTICE_TEMPLATES = (
    ("mit", "Licensed under the {{MIT License}}"),
    ("mit", "{{MIT License}}"),
    ("mit", "{{SPDX-License-Identifier: MIT}}"),
    (
        "mit",
        """{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        {{without restriction}}, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    ("apache-2.0", "{{Apache License}}, Version {{2.0}}"),
    ("apache-2.0", "{{SPDX-License-Identifier: Apache-2.0}}"),
    (
        "apache-2.0",
        """Licensed under the {{Apache License}}, Version {{2.0}} (the "License"); you may not use
        this file except in compliance with the License.""",
    ),
    ("gpl-2.0", "GNU {{General Public License, version 2}}"),
    ("gpl-2.0", "{{SPDX-License-Identifier: GPL-2.0}}"),
    (
        "gpl-2.0",
        """you can redistribute it and/or modify it under the terms of the {{GNU General Public
        License}} as published by the Free Software Foundation; either {{version 2}} of the
        License""",
    ),
    ("gpl-3.0", "GNU {{General Public License, version 3}}"),
    ("gpl-3.0", "{{SPDX-License-Identifier: GPL-3.0}}"),
    (
        "gpl-3.0",
        """you can redistribute it and/or modify it under the terms of the {{GNU General Public
        License}} as published by the Free Software Foundation, either {{version 3}} of the
        License""",
    ),
    ("lgpl-2.1", "GNU {{Lesser General Public License}}, version {{2.1}}"),
    ("lgpl-3.0", "GNU {{Lesser General Public License}}, {{version 3}}"),
    ("lgpl", "GNU {{Lesser General Public License}}"),
    ("agpl-3.0", "GNU {{Affero General Public License}}, {{version 3}}"),
    ("agpl", "GNU {{Affero General Public License}}"),
    ("mpl-2.0", "{{Mozilla Public License}}, v. {{2.0}}"),
    ("bsd-2-clause", "{{BSD 2-Clause}}"),
    ("bsd-3-clause", "{{BSD 3-Clause}}"),
    (
        "bsd",
        """{{Redistribution and use in source and binary forms}}, with or without modification,
        {{are permitted}} provided that the following conditions are met""",
    ),
    (
        "isc",
        """{{Permission to use, copy, modify}}, and/or distribute this software for any purpose
        {{with or without fee}} is hereby granted""",
    ),
    (
        "unlicense",
        "This is {{free and unencumbered software}} released into the public domain",
    ),
    ("cc0", "{{CC0 1.0}}"),
    ("cc-by", "{{Creative Commons Attribution}}"),
    ("cc-by-sa", "{{CC BY-SA}}"),
    ("cc-by-sa", "{{Creative Commons Attribution-ShareAlike}}"),
    ("cc-by-nd", "{{CC BY-ND}}"),
    ("cc-by-nd", "{{Creative Commons Attribution-NoDerivatives}}"),
    ("cc-by-nc", "{{CC BY-NC}}"),
    ("cc-by-nc", "{{Creative Commons Attribution-NonCommercial}}"),
    ("cc-by-nc-sa", "{{CC BY-NC-SA}}"),
    ("cc-by-nc-sa", "{{Creative Commons Attribution-NonCommercial-ShareAlike}}"),
    ("cc-by-nc-nd", "{{CC BY-NC-ND}}"),
    ("cc-by-nc-nd", "{{Creative Commons Attribution-NonCommercial-NoDerivatives}}"),
)
