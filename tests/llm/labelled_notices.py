"""README, file header and news-style texts, labelled with the licences they declare.

The texts and the names in them are fictional test data, not generated from the templates.
"""

LABELLED_NOTICES = {
    "## License\n\nTinyqueue is open-sourced software licensed under the [MIT license].": "MIT",
    "The gem is available as open source under the terms of the MIT License.": "MIT",
    '{"name": "left-trim", "version": "1.0.2", "license": "ISC"}': "ISC",
    "Fernlib is MIT licensed, as found in the LICENSE file.": "MIT",
    "Code released under the MIT License. Docs released under CC BY 3.0.": "MIT CC-BY-3.0",
    "# Distributed under the 3-clause BSD licence; see COPYING.": "BSD-3-Clause",
    "Use of this source code is governed by a BSD-style license.": "LicenseRef-Unknown",
    "Acme licenses this file to You under the Apache License, Version 2.0 (the License).": (
        "Apache-2.0"
    ),
    "Dual-licensed under the MIT license or the Apache License, Version 2.0.": "MIT Apache-2.0",
    "Licensed under either of Apache License, Version 2.0 or MIT license.": "Apache-2.0 MIT",
    "// SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note": "GPL-2.0",
    "/* SPDX-License-Identifier: (LGPL-2.1+ OR BSD-2-Clause) */": "LGPL-2.1 BSD-2-Clause",
    "# SPDX-License-Identifier: BUSL-1.1": "LicenseRef-Unknown",
    "Plugin Name: Gallery\nLicense: GPLv2 or later\nAuthor: Acme": "GPL-2.0",
    "You may modify it under the terms of the GNU General Public License version 2 only.": (
        "GPL-2.0"
    ),
    "The server is published under the GNU AGPL v3, the client under MPL 2.0.": "AGPL-3.0 MPL-2.0",
    "This library is free software; you can redistribute it and/or\n * modify it under the terms "
    "of the GNU Lesser General Public\n * License as published by the Free Software Foundation; "
    "either\n * version 2.1 of the License, or (at your option) any later version.": "LGPL-2.1",
    "The engine was released under the GPL in 1999.": "LicenseRef-GPL-Unknown-Version",
    "Made available under the terms of the Eclipse Public License v1.0.": "EPL-1.0",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0.": (
        "CC-BY-SA-4.0"
    ),
    "This file is licensed under the Creative Commons Attribution-Share Alike 2.5 Generic "
    "license.": "CC-BY-SA-2.5",
    "Open access article distributed under the terms of the Creative Commons Attribution 4.0 "
    "International License, which permits unrestricted use.": "CC-BY-4.0",
    "Photo: Acme Studio / CC BY-NC-ND 2.0": "CC-BY-NC-ND-2.0",
    "The data are released under CC0 1.0 Universal.": "CC0-1.0",
    "Copy this document under the terms of the GNU Free Documentation License, Version 1.3.": (
        "GFDL-1.3"
    ),
    "The weights are released under the Acme Community License Agreement.": "LicenseRef-Unknown",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.": (
        "LicenseRef-Unknown"
    ),
    "Distributed under the Boost Software License, Version 1.0.": "LicenseRef-Unknown",
    "© 2019 Acme Ltd. ALL RIGHTS RESERVED | Privacy | Terms": "LicenseRef-All-Rights-Reserved",
    "The prisoner was released under supervision, and lost their driving licence.": "",
    "The documents were released under the Freedom of Information Act.": "",
    "Grants are available under the terms of the 1998 agreement.": "",
    "The novel was published under a pen name while its author taught at MIT.": "",
    "Which is better for a library, the MIT License or the Apache License, Version 2.0?": "",
    "The GNU General Public License, version 3 was drafted over eighteen months.": "",
    "The artwork is not licensed under the GPL.": "",
    "The site runs under Apache with a licence server behind it.": "",
    "All rights and duties are reserved to the states.": "",
    "Taxis licensed under the 1847 Act may wait at the rank.": "",
    "Permission is hereby granted to the bearer to enter the grounds free of charge.": "",
}
