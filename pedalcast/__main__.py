from pedalcast.cli import main

raise SystemExit(main())
