from trajkit.cli import main

raise SystemExit(main())
